SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ingestion_ts) / 86400000000) AS INTEGER) AS ingestion_date,
       ingestion_hour,
       count(*) AS total_rows,
       count(*) FILTER (WHERE number < 0) AS negative_rows,
       count(*) FILTER (WHERE number > 9999) AS too_large_rows,
       count(*) FILTER (WHERE number IS NULL) AS null_rows
FROM raw_numbers
GROUP BY ALL
