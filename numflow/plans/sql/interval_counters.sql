SELECT metric, to_timestamp(CAST((epoch_us(ts) - epoch_us(ts) % 3600000000) / 1000000 AS BIGINT)) AS window_start, sum(value) AS total
FROM metric_events WHERE kind = 'counter'
GROUP BY ALL
