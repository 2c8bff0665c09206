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
  WHERE metric = 'flink_jobmanager_job_uptime' AND coalesce(job_name, '') = 'number-enrich'
), once AS (
  SELECT metric, labels_text, area, gc, instance, job, job_name, metric_type, task_name, topic, ts, max(value) AS value
  FROM kept GROUP BY ALL
),
latest AS (
  SELECT labels_text, max(ts) AS ts FROM once GROUP BY ALL
)
SELECT l.labels_text, l.ts, o.value, o.value / 1000.0 AS uptime_seconds,
       CASE WHEN o.value IS NULL OR isnan(o.value) THEN 'N/A' ELSE printf('%.3f', o.value) END AS shown
FROM latest l JOIN once o ON o.labels_text = l.labels_text AND o.ts = l.ts
