-- Per UTC ingestion day: rows accepted, rows rejected, and accepted rows that have a spelling.
SELECT day, sum(is_raw) AS raw_rows, sum(is_rejected) AS quarantine_rows, sum(is_spelled) AS spelled_rows
FROM (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ingestion_ts) / 86400000000) AS INTEGER) AS day,
         1 AS is_raw, 0 AS is_rejected, CASE WHEN number BETWEEN 0 AND 9999 THEN 1 ELSE 0 END AS is_spelled
  FROM raw_numbers
  UNION ALL
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ingestion_ts) / 86400000000) AS INTEGER), 0, 1, 0
  FROM invalid_numbers
)
GROUP BY day
