WITH kept AS (
  SELECT ts, metric, concat_ws(',',
    CASE WHEN area <> '' THEN 'area=' || area END,
    CASE WHEN gc <> '' THEN 'gc=' || gc END,
    CASE WHEN instance <> '' THEN 'instance=' || instance END,
    CASE WHEN job <> '' THEN 'job=' || job END,
    CASE WHEN job_name <> '' THEN 'job_name=' || job_name END,
    CASE WHEN metric_type <> '' THEN 'metric_type=' || metric_type END,
    CASE WHEN task_name <> '' THEN 'task_name=' || task_name END,
    CASE WHEN topic <> '' THEN 'topic=' || topic END) AS labels_text,
         coalesce(area, '') AS area, coalesce(gc, '') AS gc, coalesce(instance, '') AS instance,
         coalesce(job, '') AS job, coalesce(job_name, '') AS job_name, coalesce(metric_type, '') AS metric_type,
         coalesce(task_name, '') AS task_name, coalesce(topic, '') AS topic, value
  FROM samples
  WHERE metric = 'process_cpu_seconds_total' AND coalesce(job, '') = 'kafka' AND value IS NOT NULL AND NOT isnan(value)
), once AS (
  SELECT metric, labels_text, area, gc, instance, job, job_name, metric_type, task_name, topic, ts, max(value) AS value
  FROM kept GROUP BY ALL
),
copies AS (
  SELECT o.*, unnest(generate_series((epoch_us(ts) - 21600000000) // 10800000000 + 1,
                                     epoch_us(ts) // 10800000000)) AS k
  FROM once o
), stepped AS (
  SELECT *, value - lag(value) OVER (PARTITION BY metric, labels_text, k ORDER BY ts) AS d,
         lag(value) OVER (PARTITION BY metric, labels_text, k ORDER BY ts) AS prev
  FROM copies
), rates AS (
  SELECT metric, labels_text, area, gc, instance, job, job_name, metric_type, task_name, topic,
         to_timestamp(k * 10800) AS window_start,
         sum(CASE WHEN prev IS NULL THEN 0 WHEN value < prev THEN value ELSE value - prev END)
           / ((max(epoch_us(ts)) - min(epoch_us(ts))) / 1000000.0) AS rate
  FROM stepped GROUP BY ALL
  HAVING max(ts) > min(ts)
)
SELECT labels_text, window_start, rate FROM rates
