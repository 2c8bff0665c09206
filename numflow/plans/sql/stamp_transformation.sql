SELECT number, TIMESTAMPTZ '2024-11-26 08:00:00+00' AS transformation_ts, DATE '2024-11-26' AS transformation_date
FROM raw_numbers
