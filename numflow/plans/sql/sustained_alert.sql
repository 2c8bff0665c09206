-- Series-count rules per tick: live series, condition, and firing after the hold time.
WITH kept AS (
  SELECT epoch_us(ts) AS us, metric, concat_ws(',',
    CASE WHEN area <> '' THEN 'area=' || area END,
    CASE WHEN gc <> '' THEN 'gc=' || gc END,
    CASE WHEN instance <> '' THEN 'instance=' || instance END,
    CASE WHEN job <> '' THEN 'job=' || job END,
    CASE WHEN job_name <> '' THEN 'job_name=' || job_name END,
    CASE WHEN metric_type <> '' THEN 'metric_type=' || metric_type END,
    CASE WHEN task_name <> '' THEN 'task_name=' || task_name END,
    CASE WHEN topic <> '' THEN 'topic=' || topic END) AS labels_text
  FROM samples WHERE value IS NOT NULL AND NOT isnan(value)
), bounds AS (
  SELECT min(us) AS lo, max(us) AS hi FROM kept
), rules AS (
  SELECT * FROM alert_rules WHERE source = 'samples' AND measure = 'series'
), ticks AS (
  SELECT r.rule_id, unnest(generate_series(b.lo - b.lo % (CAST(r.step_seconds AS BIGINT) * 1000000),
                                           b.hi - b.hi % (CAST(r.step_seconds AS BIGINT) * 1000000),
                                           CAST(r.step_seconds AS BIGINT) * 1000000)) AS tick_us
  FROM rules r, bounds b
), live AS (
  SELECT r.rule_id, k.us - k.us % (CAST(r.step_seconds AS BIGINT) * 1000000) AS tick_us, count(DISTINCT k.labels_text) AS n
  FROM kept k JOIN rules r ON k.metric = r.metric
  GROUP BY ALL
), evaluated AS (
  SELECT t.rule_id, t.tick_us, coalesce(l.n, 0) AS live_series, r.op, r.threshold, r.hold_seconds, r.step_seconds
  FROM ticks t JOIN rules r ON r.rule_id = t.rule_id
  LEFT JOIN live l ON l.rule_id = t.rule_id AND l.tick_us = t.tick_us
), flagged AS (
  SELECT *, coalesce(CASE op WHEN '<' THEN live_series < threshold WHEN '<=' THEN live_series <= threshold
                     WHEN '>' THEN live_series > threshold WHEN '>=' THEN live_series >= threshold
                     WHEN '=' THEN live_series = threshold WHEN '==' THEN live_series = threshold
                     WHEN '!=' THEN live_series <> threshold END, false) AS condition FROM evaluated
), with_prev AS (
  SELECT *, lag(condition) OVER (PARTITION BY rule_id ORDER BY tick_us) AS prev_condition FROM flagged
), heads AS (
  SELECT *, CASE WHEN condition AND NOT coalesce(prev_condition, false) THEN tick_us END AS head FROM with_prev
), runs AS (
  SELECT *, max(head) OVER (PARTITION BY rule_id ORDER BY tick_us
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
  FROM heads
)
SELECT rule_id, to_timestamp(tick_us // 1000000) AS tick, live_series, condition,
       coalesce(condition AND (tick_us - run_start) // 1000000 >= hold_seconds, false) AS firing
FROM runs
