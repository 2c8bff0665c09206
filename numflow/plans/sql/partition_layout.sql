SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ingestion_ts) / 86400000000) AS INTEGER) AS ingestion_date,
       ingestion_hour, count(*) AS row_count
FROM raw_numbers
GROUP BY ALL
