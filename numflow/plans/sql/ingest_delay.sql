-- Delay of every record behind the batch that took it; the middle one of n is the ceil(n/2)-th smallest.
WITH log AS (SELECT DISTINCT * FROM ingest_offsets),
delays AS (
  SELECT batch_id, batch_ts, epoch_us(batch_ts) - epoch_us(m.timestamp) AS delay
  FROM log JOIN messages m
    ON m.topic = log.topic AND m.partition = log.partition AND m."offset" >= start_offset AND m."offset" < end_offset
)
SELECT b.batch_id, b.batch_ts, count(delay) AS records, min(delay) / 1e6 AS min_delay,
       quantile_disc(delay, 0.5) / 1e6 AS median_delay, max(delay) / 1e6 AS max_delay
FROM (SELECT DISTINCT batch_id, batch_ts FROM log) b LEFT JOIN delays USING (batch_id, batch_ts)
GROUP BY ALL
