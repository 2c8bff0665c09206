-- Final hourly counter totals once the stream has consumed every event and closed every window.
SELECT metric, to_timestamp((epoch_us(ts) - epoch_us(ts) % 3600000000) // 1000000) AS window_start, sum(value) AS total
FROM metric_events WHERE kind = 'counter'
GROUP BY ALL
