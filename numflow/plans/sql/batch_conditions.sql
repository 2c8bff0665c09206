-- What each host last reported at most an hour before each of its batches.
WITH known AS (SELECT ts, host, metric, max(value) AS value FROM metric_events WHERE NOT isnan(value) GROUP BY ALL),
latest AS (
  SELECT b.ts, b.host, k.metric, max_by(k.value, k.ts) AS value
  FROM (SELECT DISTINCT ts, host FROM metric_events WHERE metric = 'ingest_batch_ms') b
  JOIN known k ON k.host = b.host AND k.ts BETWEEN b.ts - INTERVAL 3600 SECONDS AND b.ts
  GROUP BY ALL
)
SELECT e.ts, e.host, e.value AS batch_ms, b.value AS backlog, v.value AS valid_rows, i.value AS invalid_rows
FROM metric_events e
LEFT JOIN latest b ON b.ts = e.ts AND b.host = e.host AND b.metric = 'ingest_backlog'
LEFT JOIN latest v ON v.ts = e.ts AND v.host = e.host AND v.metric = 'ingest_rows_valid'
LEFT JOIN latest i ON i.ts = e.ts AND i.host = e.host AND i.metric = 'ingest_rows_invalid'
WHERE e.metric = 'ingest_batch_ms' AND NOT isnan(e.value)
