"""From evaluated alert rules to a log of alerts, in parts that can be kept and added to.

A rule looks at steps: the ticks of a series count, or the intervals of metric events. The rows of a step shrink
to a partial result that merges with those of rows that come later. The steps of a day shrink further to spans,
runs of steps that all meet the rule's condition or all miss it. Days follow each other, so the spans of all days
give the alerts, whatever day changed last.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from numflow.functions.clock import MICROS_PER_SECOND, bucket_start, utc_date
from numflow.operators.alerts import compare
from numflow.operators.series import kept_samples

#: Partial result of one step. Rows without a rule hold the first and last time of all samples seen.
PARTIALS = (
    "rule_id long, step_start timestamp, series string, total double, most double, latest struct<ts:timestamp,value:double>"
)
#: Steps ``first`` to ``last`` (their starts) that all meet the condition, or all miss it.
SPANS = "rule_id long, first timestamp, last timestamp, met boolean"
ALERTS = "rule_id long, rule_name string, active_since timestamp, fired_at timestamp, resolved_at timestamp"


def rules_of(rules: DataFrame, source: str) -> DataFrame:
    """The rules on ``samples`` or ``metric_events`` that can be evaluated."""
    measures = ["series"] if source == "samples" else ["sum", "max", "last"]
    return rules.where((F.col("source") == source) & F.col("measure").isin(measures) & (F.col("step_seconds") > 0))


def sample_partials(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct series of each rule and tick, and the time range of all samples by day."""
    kept = kept_samples(samples).select("metric", "ts", "labels_text")
    steps = kept.join(rules.select("rule_id", "metric", "step_seconds"), "metric")
    live = steps.select("rule_id", bucket_start("ts", F.col("step_seconds")).alias("step_start"), F.col("labels_text").alias("series"))
    ranges = kept.groupBy(utc_date("ts").alias("day")).agg(F.array(F.min("ts"), F.max("ts")).alias("ends"))
    seen = ranges.select(F.lit(None).cast("long").alias("rule_id"), F.explode("ends").alias("step_start"))
    return live.distinct().unionByName(seen, allowMissingColumns=True)


def event_partials(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Sum, maximum and latest value (the largest of several) of each rule and interval."""
    rows = events.where("value is not null").join(rules.select("rule_id", "metric", "step_seconds"), "metric")
    return rows.groupBy("rule_id", bucket_start("ts", F.col("step_seconds")).alias("step_start")).agg(
        F.sum("value").alias("total"), F.max("value").alias("most"), F.max(F.struct("ts", "value")).alias("latest")
    )


def day_spans(partials: DataFrame, rules: DataFrame) -> DataFrame:
    """The spans of every rule and ``day``, from all partial results of these days."""
    steps = partials.where("rule_id is not null").groupBy("day", "rule_id", "step_start").agg(
        F.count_distinct("series").alias("series"),
        F.sum("total").alias("sum"),
        F.max("most").alias("max"),
        F.max("latest").alias("latest"),
    )
    measure = F.col("measure")
    value = F.when(measure == "series", F.col("series").cast("double")).when(measure == "sum", F.col("sum"))
    value = value.when(measure == "max", F.col("max")).otherwise(F.col("latest.value"))
    met = F.coalesce(compare(value, F.col("op"), F.col("threshold")), F.lit(False))
    judged = steps.join(rules, "rule_id").select("day", "rule_id", "step_seconds", "step_start", met.alias("met"))
    order = Window.partitionBy("day", "rule_id").orderBy("step_start")
    follows = _next_step(F.lag("step_start").over(order)) == F.col("step_start")
    starts = ~F.coalesce(follows & (F.lag("met").over(order) == F.col("met")), F.lit(False))
    spans = _runs(judged, order, starts, ["day", "rule_id", "met"], "step_start", "step_start")
    seen = partials.where("rule_id is null").groupBy("day", "rule_id").agg(
        F.min("step_start").alias("first"), F.max("step_start").alias("last")
    )
    return spans.unionByName(seen, allowMissingColumns=True)


def alerts_of_spans(spans: DataFrame, rules: DataFrame, seen: tuple[datetime, datetime] | None = None) -> DataFrame:
    """One row per alert: a run of steps that meet the condition for at least the rule's hold time.

    With ``seen``, the first and last time of all samples, steps without rows between them count no series. Without
    it, they end a run. An alert is open while its rule has no later step. The spans of one rule are ordered in one
    task; there are a few a day, or at most one for each change of the condition.
    """
    spans = spans.where("rule_id is not null").select("rule_id", "first", "last", "met")
    rules = rules.select("rule_id", "rule_name", "op", "threshold", "hold_seconds", "step_seconds")
    order = Window.partitionBy("rule_id").orderBy("first")
    if seen is not None:
        start, end = (bucket_start(F.lit(at).cast("timestamp"), F.col("step_seconds")) for at in seen)
        # A span after the end of time, so that the silence before it is found as that between any two spans.
        closing = rules.select("rule_id", _next_step(end).alias("first"), _next_step(end).alias("last"), F.lit(None).cast("boolean").alias("met"))
        spans = spans.unionByName(closing).join(rules, "rule_id")
        spans = spans.withColumn("silent_from", F.coalesce(_next_step(F.lag("last").over(order)), start))
        silence = F.struct(
            F.col("silent_from").alias("first"),
            _next_step(F.col("first"), -1).alias("last"),
            F.coalesce(compare(F.lit(0), F.col("op"), F.col("threshold")), F.lit(False)).alias("met"),
        )
        both = spans.select("rule_id", F.explode(F.array(silence, F.struct("first", "last", "met"))).alias("span"))
        spans = both.select("rule_id", "span.*").where("met is not null and first <= last")
    newest = spans.groupBy("rule_id").agg(F.max("last").alias("newest"))
    met = spans.where("met").join(rules, "rule_id")
    starts = ~F.coalesce(_next_step(F.lag("last").over(order)) == F.col("first"), F.lit(False))
    runs = _runs(met, order, starts, ["rule_id", "rule_name", "hold_seconds", "step_seconds"], "first", "last")
    held = F.ceil(F.greatest(F.col("hold_seconds"), F.lit(0)) / F.col("step_seconds"))
    fired = _next_step(F.col("first"), held)
    resolved = F.when(F.col("last") < F.col("newest"), _next_step(F.col("last")))
    return runs.join(newest, "rule_id").where(fired <= F.col("last")).select(
        "rule_id", "rule_name", F.col("first").alias("active_since"), fired.alias("fired_at"), resolved.alias("resolved_at")
    )


def _next_step(start: Column, steps: Column | int = 1) -> Column:
    """Start of the step that lies ``steps`` after the one that starts at ``start``."""
    return F.timestamp_micros(F.unix_micros(start) + F.col("step_seconds").cast("long") * steps * MICROS_PER_SECOND)


def _runs(rows: DataFrame, order: Window, starts: Column, keys: list[str], first: str, last: str) -> DataFrame:
    """Rows merged from each one where ``starts`` is true up to the next such row."""
    numbered = rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order))
    return numbered.groupBy(*keys, "run").agg(F.min(first).alias("first"), F.max(last).alias("last")).drop("run")
