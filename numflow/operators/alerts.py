"""Alert rules evaluated over intervals or ticks, with a hold time (``for:``) before firing.

A rule is a row of the rules table: metric, measure, comparison, threshold, hold and step. A condition
must hold over consecutive steps without a break for ``hold_seconds`` before the alert fires; 0 fires at
once. Runs are found in blocks of steps and chained across blocks (``mark_firing``), so no task orders
all steps of a rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from numflow.functions.clock import MICROS_PER_SECOND, bucket_start

_COMPARISONS = {
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "=": lambda a, b: a == b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
}


def compare(value: Column, op: Column, threshold: Column) -> Column:
    """``value op threshold`` with the operator taken from a column."""
    expr = None
    for symbol, fn in _COMPARISONS.items():
        branch = (op == symbol, fn(value, threshold))
        expr = F.when(*branch) if expr is None else expr.when(*branch)
    return expr


# Evaluation steps per block when finding runs; each (rule, block) is ordered in one task.
BLOCK_STEPS = 4096


def mark_firing(
    evaluated: DataFrame, time_col: str, flag_col: str, block_steps: int = BLOCK_STEPS
) -> DataFrame:
    """Add ``firing``: the flag has held over consecutive steps for at least the rule's hold.

    Expects ``rule_id``, ``step_seconds``, ``hold_seconds``, the time column and the boolean flag.
    Steps are consecutive when they are exactly ``step_seconds`` apart; a run starts at a flagged step
    whose predecessor is missing, not consecutive or not flagged.

    Runs are found in two levels so that no task orders all steps of a rule: inside blocks of
    ``block_steps`` steps each row learns the start of its run within the block; a per-block summary
    (first and last step, the local start of the tail run) is chained over the rule's blocks, a list
    of span / (step * block_steps) rows, to carry run starts across block edges.
    """
    step_us = F.col("step_seconds").cast("long") * MICROS_PER_SECOND
    block_us = step_us * int(block_steps)
    t_us = F.unix_micros(F.col(time_col))
    flag = F.coalesce(F.col(flag_col), F.lit(False))
    rows = evaluated.withColumn("_t", t_us).withColumn("_flag", flag).withColumn(
        "_block", ((F.col("_t") - F.pmod(F.col("_t"), block_us)) / block_us).cast("long")
    )
    in_block = Window.partitionBy("rule_id", "_block").orderBy("_t")
    prev_t = F.lag("_t").over(in_block)
    prev_flag = F.lag("_flag").over(in_block)
    contiguous = prev_t.isNotNull() & (F.col("_t") - prev_t == step_us)
    head = F.col("_flag") & ~(contiguous & F.coalesce(prev_flag, F.lit(False)))
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("_head", F.when(head, F.col("_t"))).withColumn(
        "_local_start", F.when(F.col("_flag"), F.max("_head").over(upto))
    )

    blocks = local.groupBy("rule_id", "_block", "step_seconds").agg(
        F.min("_t").alias("first_t"),
        F.max("_t").alias("last_t"),
        F.min_by("_flag", "_t").alias("first_flag"),
        F.max_by("_flag", "_t").alias("last_flag"),
        F.max_by("_local_start", "_t").alias("tail_start"),
    )
    chain = Window.partitionBy("rule_id").orderBy("_block")
    continues = (
        F.col("first_flag")
        & F.coalesce(F.lag("last_flag").over(chain), F.lit(False))
        & (F.col("first_t") - F.lag("last_t").over(chain) == step_us)
    )
    through = F.coalesce(F.col("tail_start") == F.col("first_t"), F.lit(False))
    linked = blocks.withColumn("_continues", F.coalesce(continues, F.lit(False))).withColumn(
        "_breaker", ~(through & F.col("_continues"))
    )
    upto_block = chain.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    true_tail = F.last(
        F.when(F.col("_breaker"), F.struct(F.col("tail_start").alias("s"))), ignorenulls=True
    ).over(upto_block)["s"]
    carried = linked.withColumn("_true_tail", true_tail).select(
        "rule_id",
        "_block",
        "first_t",
        F.when(F.col("_continues"), F.lag("_true_tail").over(chain)).alias("_carried"),
    )
    joined = local.join(carried, ["rule_id", "_block"], "left")
    run_start = F.when(
        (F.col("_local_start") == F.col("first_t")) & F.col("_carried").isNotNull(), F.col("_carried")
    ).otherwise(F.col("_local_start"))
    firing = F.col("_flag") & (
        (F.col("_t") - run_start) >= F.col("hold_seconds").cast("long") * MICROS_PER_SECOND
    )
    return joined.withColumn("firing", F.coalesce(firing, F.lit(False))).drop(
        "_t", "_flag", "_block", "_head", "_local_start", "first_t", "_carried"
    )


def of_metrics(rows: DataFrame, metrics: Sequence[str] | None) -> DataFrame:
    """Only the rows of these metrics, tested at the scan; all rows if the caller does not name any."""
    return rows if metrics is None else rows.where(F.col("metric").isin(list(metrics)))


def volume_alert(events: DataFrame, rules: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Evaluate metric-event rules per interval: sum, max or last value against the threshold.

    ``metrics`` narrows the evaluation to rules on these metrics, so that the scan skips all others.

    One row per (rule, interval) that has at least one non-NULL event; a missing interval breaks a run.
    Rules without a positive step cannot be evaluated and give no rows.
    """
    rules = rules.where((F.col("source") == "metric_events") & (F.col("step_seconds") > 0)).select(
        "rule_id", "metric", "measure", "op", "threshold", "hold_seconds", "step_seconds"
    )
    rules, events = of_metrics(rules, metrics), of_metrics(events, metrics)
    matched = events.where(F.col("value").isNotNull()).join(rules, "metric")
    bucketed = matched.withColumn("interval_start", bucket_start("ts", F.col("step_seconds")))
    keys = ["rule_id", "measure", "op", "threshold", "hold_seconds", "step_seconds", "interval_start"]
    # Per exact time first (sum and largest value), so the latest value is a plain max_by and every
    # step is a hash aggregation.
    per_time = bucketed.groupBy(*keys, "ts").agg(
        F.sum("value").alias("_sum"), F.max("value").alias("_max")
    )
    per_interval = per_time.groupBy(*keys).agg(
        F.sum("_sum").alias("_sum"),
        F.max("_max").alias("_max"),
        F.max_by("_max", "ts").alias("_last"),
    )
    measure = (
        F.when(F.col("measure") == "sum", F.col("_sum"))
        .when(F.col("measure") == "max", F.col("_max"))
        .when(F.col("measure") == "last", F.col("_last"))
    )
    evaluated = per_interval.withColumn("measure_value", measure).withColumn(
        "breach", F.coalesce(compare(F.col("measure_value"), F.col("op"), F.col("threshold")), F.lit(False))
    )
    return mark_firing(evaluated, "interval_start", "breach").select(
        "rule_id", "interval_start", "measure_value", "breach", "firing"
    )


def sustained_alert(kept: DataFrame, rules: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Evaluate series-count rules per tick over normalised samples (see ``series.kept_samples``).

    Ticks per rule run from the bucket of the earliest to that of the latest sample in ``kept``;
    ``live_series`` is the number of distinct series of the rule's metric in [tick, tick + step).
    """
    rules = rules.where(
        (F.col("source") == "samples") & (F.col("measure") == "series") & (F.col("step_seconds") > 0)
    ).select("rule_id", "metric", "op", "threshold", "hold_seconds", "step_seconds")
    rules = of_metrics(rules, metrics)
    span = kept.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    if span is None or span["lo"] is None:
        return kept.sparkSession.createDataFrame(
            [], "rule_id bigint, tick timestamp, live_series bigint, condition boolean, firing boolean"
        )
    lo, hi = span["lo"], span["hi"]
    step = F.col("step_seconds")
    ticks = rules.select(
        "rule_id",
        F.explode(
            F.sequence(
                bucket_start(F.lit(lo), step),
                bucket_start(F.lit(hi), step),
                F.make_dt_interval(secs=step),
            )
        ).alias("tick"),
    )
    candidates = of_metrics(kept, metrics)
    live = (
        candidates.select("metric", "ts", "labels_text")
        .join(rules.select("rule_id", "metric", "step_seconds"), "metric")
        .withColumn("tick", bucket_start("ts", step))
        .groupBy("rule_id", "tick")
        .agg(F.count_distinct("labels_text").alias("live_series"))
    )
    evaluated = (
        ticks.join(live, ["rule_id", "tick"], "left")
        .join(rules, "rule_id")
        .withColumn("live_series", F.coalesce("live_series", F.lit(0)).cast("long"))
        .withColumn(
            "condition",
            F.coalesce(compare(F.col("live_series"), F.col("op"), F.col("threshold")), F.lit(False)),
        )
    )
    return mark_firing(evaluated, "tick", "condition").select(
        "rule_id", "tick", "live_series", "condition", "firing"
    )
