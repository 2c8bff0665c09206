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
  WHERE true AND value IS NOT NULL AND NOT isnan(value)
), once AS (
  SELECT metric, labels_text, area, gc, instance, job, job_name, metric_type, task_name, topic, ts, max(value) AS value
  FROM kept GROUP BY ALL
),
bounds AS (
  SELECT min(epoch_us(ts)) // 3600000000 AS lo, max(epoch_us(ts)) // 3600000000 AS hi FROM once
), ticks AS (
  SELECT unnest(generate_series(lo, hi)) AS k FROM bounds
), live AS (
  SELECT epoch_us(ts) // 3600000000 AS k, count(DISTINCT labels_text) AS n
  FROM once WHERE metric = 'flink_taskmanager_Status_JVM_CPU_Time' GROUP BY ALL
)
SELECT to_timestamp(ticks.k * 3600) AS tick, coalesce(live.n, 0) AS live_series
FROM ticks LEFT JOIN live ON live.k = ticks.k
