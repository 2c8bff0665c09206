-- The raw layer as it stood at 2024-11-26 00:00 UTC.
SELECT number, ingestion_ts, ingestion_hour
FROM raw_numbers
WHERE epoch_us(ingestion_ts) <= epoch_us(TIMESTAMPTZ '2024-11-26 00:00:00+00')
