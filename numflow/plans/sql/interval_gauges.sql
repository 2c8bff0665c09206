-- Last gauge value per metric and hour; ties on time go to the larger value.
SELECT metric, to_timestamp(CAST((epoch_us(ts) - epoch_us(ts) % 3600000000) / 1000000 AS BIGINT)) AS window_start, arg_max(value, (epoch_us(ts), value)) AS value
FROM metric_events WHERE kind = 'gauge' AND value IS NOT NULL
GROUP BY ALL
