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
  WHERE metric IN ('flink_taskmanager_Status_JVM_GarbageCollector_G1_Old_Generation_Time', 'flink_taskmanager_Status_JVM_GarbageCollector_G1_Young_Generation_Time') AND value IS NOT NULL AND NOT isnan(value)
), once AS (
  SELECT metric, labels_text, area, gc, instance, job, job_name, metric_type, task_name, topic, ts, max(value) AS value
  FROM kept GROUP BY ALL
), grid AS (
  SELECT metric, labels_text, area, gc, instance, job, job_name, metric_type, task_name, topic,
         to_timestamp(CAST((epoch_us(ts) - epoch_us(ts) % 3600000000) / 1000000 AS BIGINT)) AS bucket_start,
         arg_max(value, (epoch_us(ts), value)) AS value
  FROM once GROUP BY ALL
)
SELECT a.bucket_start, a.labels_text, a.value + b.value AS value
FROM grid a JOIN grid b ON a.labels_text = b.labels_text AND a.bucket_start = b.bucket_start
WHERE a.metric = 'flink_taskmanager_Status_JVM_GarbageCollector_G1_Old_Generation_Time' AND b.metric = 'flink_taskmanager_Status_JVM_GarbageCollector_G1_Young_Generation_Time'
