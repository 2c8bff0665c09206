SELECT number, ingestion_ts, ingestion_hour FROM raw_numbers
