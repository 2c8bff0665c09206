-- Raw rows of UTC day 2024-11-25 with the stored hour label '12'.
SELECT number, ingestion_ts, ingestion_hour
FROM raw_numbers
WHERE epoch_us(ingestion_ts) >= epoch_us(TIMESTAMPTZ '2024-11-25 00:00:00+00')
  AND epoch_us(ingestion_ts) < epoch_us(TIMESTAMPTZ '2024-11-26 00:00:00+00')
  AND ingestion_hour = '12'
