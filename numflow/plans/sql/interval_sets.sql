SELECT metric, to_timestamp(CAST((epoch_us(ts) - epoch_us(ts) % 3600000000) / 1000000 AS BIGINT)) AS window_start, count(DISTINCT value) AS members
FROM metric_events WHERE kind = 'set'
GROUP BY ALL
