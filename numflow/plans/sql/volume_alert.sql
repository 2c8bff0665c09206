-- Metric-event rules per interval: measure, breach, and firing after the hold time.
WITH rules AS (
  SELECT * FROM alert_rules WHERE source = 'metric_events'
), ev AS (
  SELECT r.rule_id, r.measure, r.op, r.threshold, r.hold_seconds, r.step_seconds, e.value,
         epoch_us(e.ts) AS us,
         epoch_us(e.ts) - epoch_us(e.ts) % (CAST(r.step_seconds AS BIGINT) * 1000000) AS start_us
  FROM metric_events e JOIN rules r ON e.metric = r.metric
  WHERE e.value IS NOT NULL
), aggregated AS (
  SELECT rule_id, measure, op, threshold, hold_seconds, step_seconds, start_us,
         sum(value) AS total, max(value) AS highest, arg_max(value, (us, value)) AS latest
  FROM ev
  GROUP BY rule_id, measure, op, threshold, hold_seconds, step_seconds, start_us
), per_interval AS (
  SELECT *, CASE measure WHEN 'sum' THEN total WHEN 'max' THEN highest WHEN 'last' THEN latest END AS measure_value
  FROM aggregated
), flagged AS (
  SELECT *, coalesce(CASE op WHEN '<' THEN measure_value < threshold WHEN '<=' THEN measure_value <= threshold
                     WHEN '>' THEN measure_value > threshold WHEN '>=' THEN measure_value >= threshold
                     WHEN '=' THEN measure_value = threshold WHEN '==' THEN measure_value = threshold
                     WHEN '!=' THEN measure_value <> threshold END, false) AS breach FROM per_interval
), with_prev AS (
  SELECT *, lag(start_us) OVER w AS prev_us, lag(breach) OVER w AS prev_breach
  FROM flagged WINDOW w AS (PARTITION BY rule_id ORDER BY start_us)
), heads AS (
  SELECT *, CASE WHEN breach AND NOT (prev_us IS NOT NULL AND start_us - prev_us = CAST(step_seconds AS BIGINT) * 1000000
                                      AND coalesce(prev_breach, false)) THEN start_us END AS head
  FROM with_prev
), runs AS (
  SELECT *, max(head) OVER (PARTITION BY rule_id ORDER BY start_us
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
  FROM heads
)
SELECT rule_id, to_timestamp(start_us // 1000000) AS interval_start, measure_value, breach,
       coalesce(breach AND (start_us - run_start) // 1000000 >= hold_seconds, false) AS firing
FROM runs
