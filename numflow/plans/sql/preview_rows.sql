SELECT CAST(row_number() OVER (ORDER BY ingestion_ts ASC NULLS LAST, number ASC NULLS LAST) AS INTEGER) AS rank,
       number, ingestion_ts, ingestion_hour
FROM raw_numbers
ORDER BY ingestion_ts ASC NULLS LAST, number ASC NULLS LAST
LIMIT 20
