-- UTC calendar day of each ingestion time.
SELECT ingestion_ts,
       DATE '1970-01-01' + CAST(floor(epoch_us(ingestion_ts) / 86400000000) AS INTEGER) AS ingestion_date
FROM raw_numbers
