-- Nearest-rank percentiles of timings per metric and hour.
WITH t AS (
  SELECT metric, to_timestamp(CAST((epoch_us(ts) - epoch_us(ts) % 3600000000) / 1000000 AS BIGINT)) AS window_start, value
  FROM metric_events WHERE kind = 'timing' AND value IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY metric, window_start ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY metric, window_start) AS n
  FROM t
), wanted AS (
  SELECT * FROM (VALUES (5000), (9000), (9900), (9990), (9995), (10000)) p(pp)
)
SELECT metric, window_start, pp / 100.0 AS p, value
FROM ranked JOIN wanted ON rn = greatest(1, (n * pp + 9999) // 10000)
