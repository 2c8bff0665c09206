-- Two-digit UTC hour of each ingestion time.
SELECT ingestion_ts,
       lpad(CAST(CAST(floor(epoch_us(ingestion_ts) / 3600000000) AS BIGINT) % 24 AS VARCHAR), 2, '0') AS hour_label
FROM raw_numbers
