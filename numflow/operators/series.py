"""Operators over scraped, labelled time series (the dashboard query language re-expressed on DataFrames).

Samples arrive one row per scrape with one column per label. ``kept_samples`` normalises them: NULL or
NaN values are dropped, a missing label reads as '', and the series key is ``metric`` plus every label
column (``labels_text`` renders the non-empty ones). Everything below is a ``groupBy`` or a window whose
partition includes a time bucket, so a single very busy series is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from numflow.functions.clock import MICROS_PER_SECOND, bucket_start, utc_instant
from numflow.functions.labels import SAMPLE_LABELS, label_or_empty, labels_text, present_labels

Matcher = tuple[str, str, str]  # (label, '=' or '!=', text)


def normalised(samples: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """Every label as a non-NULL string ('' when missing), plus ``labels_text``."""
    labels = list(labels) if labels is not None else present_labels(samples, SAMPLE_LABELS)
    out = samples.select(
        "ts", "metric", *[label_or_empty(name, labels).alias(name) for name in labels], "value"
    )
    return out.withColumn("labels_text", labels_text(labels))


def matcher_condition(matchers: Sequence[Matcher], labels: Sequence[str]) -> Column:
    """All matchers as one predicate; a missing label reads as ''."""
    cond = F.lit(True)
    for name, op, text in matchers:
        value = label_or_empty(name, labels)
        if op == "=":
            cond = cond & (value == F.lit(text))
        elif op == "!=":
            cond = cond & (value != F.lit(text))
        else:
            raise ValueError(f"unsupported matcher operator {op!r}")
    return cond


def kept_samples(
    samples: DataFrame,
    metrics: Sequence[str] | str | None = None,
    matchers: Sequence[Matcher] = (),
    *,
    keep_missing: bool = False,
) -> DataFrame:
    """Samples of the given metrics that satisfy the matchers, normalised.

    NULL and NaN values are dropped unless ``keep_missing``. Metric and matcher filters are applied on the
    raw columns first so that they are pushed to the Parquet scan.
    """
    labels = present_labels(samples, SAMPLE_LABELS)
    if isinstance(metrics, str):
        metrics = [metrics]
    rows = samples
    if metrics is not None:
        rows = rows.where(F.col("metric").isin(list(metrics)))
    if matchers:
        rows = rows.where(matcher_condition(matchers, labels))
    if not keep_missing:
        rows = rows.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return normalised(rows, labels)


def series_keys(df: DataFrame) -> list[str]:
    """Columns identifying a series: the metric and every label column."""
    return ["metric", *present_labels(df, SAMPLE_LABELS)]


def distinct_samples(kept: DataFrame) -> DataFrame:
    """One row per (series, ts): exact repeats collapse (the larger value wins if copies disagree).

    ``labels_text`` follows from the labels; as a key, and not as an aggregated text, it keeps the
    aggregation hash-based.
    """
    return kept.groupBy(*series_keys(kept), "labels_text", "ts").agg(F.max("value").alias("value"))


def select_series(kept: DataFrame) -> DataFrame:
    """One row per kept sample: ts, metric, labels_text, value."""
    return distinct_samples(kept).select("ts", "metric", "labels_text", "value")


def scale_series(kept: DataFrame, divisor: float) -> DataFrame:
    """Values divided by a constant, such as milliseconds to seconds."""
    return select_series(kept).withColumn("value", F.col("value") / F.lit(float(divisor)))


def on_grid(kept: DataFrame, step_seconds: int) -> DataFrame:
    """Per series and bucket [k*step, (k+1)*step) the value of the latest sample.

    Two samples of one series at the same time are stored copies, so ``max_by`` on the time needs no
    tie-break and the aggregation stays hash-based.
    """
    keys = series_keys(kept)
    return (
        kept.withColumn("bucket_start", bucket_start("ts", step_seconds))
        .groupBy(*keys, "bucket_start")
        .agg(F.max_by("value", "ts").alias("value"))
    )


def remaining_labels(df: DataFrame, without: Sequence[str]) -> list[str]:
    """Label columns left after removing ``without``."""
    return [c for c in present_labels(df, SAMPLE_LABELS) if c not in set(without)]


def sum_without(
    values: DataFrame, without: Sequence[str], time_col: str, *, by_metric: bool = False
) -> DataFrame:
    """Sum per time key over series whose labels agree apart from ``without``."""
    keep = remaining_labels(values, without)
    keys = (["metric"] if by_metric else []) + keep + [time_col]
    summed = values.groupBy(*keys).agg(F.sum("value").alias("value"))
    return summed.withColumn("labels_text", labels_text(keep))


def combine_series(kept: DataFrame, metric_a: str, metric_b: str, step_seconds: int) -> DataFrame:
    """a + b per shared label set and bucket; a point on one side only gives no row.

    Both sides are put on the grid by one aggregation keyed on (labels, bucket) with a latest-value
    per side, instead of two aggregations and a join: one shuffle.
    """
    labels = present_labels(kept, SAMPLE_LABELS)
    bucketed = kept.withColumn("bucket_start", bucket_start("ts", step_seconds))
    is_a = F.col("metric") == metric_a
    is_b = F.col("metric") == metric_b
    per_bucket = bucketed.groupBy(*labels, "labels_text", "bucket_start").agg(
        F.max_by(F.when(is_a, F.col("value")), F.when(is_a, F.col("ts"))).alias("a"),
        F.max_by(F.when(is_b, F.col("value")), F.when(is_b, F.col("ts"))).alias("b"),
    )
    return per_bucket.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        "bucket_start", "labels_text", (F.col("a") + F.col("b")).alias("value")
    )


def series_summary(
    kept: DataFrame, start: str | datetime | None = None, end: str | datetime | None = None
) -> DataFrame:
    """Minimum, maximum, mean and latest value per series over [start, end)."""
    rows = kept
    if start is not None:
        rows = rows.where(F.col("ts") >= F.lit(utc_instant(start)))
    if end is not None:
        rows = rows.where(F.col("ts") < F.lit(utc_instant(end)))
    once = distinct_samples(rows)
    # After de-duplication each series has one sample per time, so max_by needs no tie-break and the
    # aggregation stays hash-based.
    return once.groupBy("metric", "labels_text").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.max_by("value", "ts").alias("current_value"),
    )


def latest_value(kept_with_missing: DataFrame) -> DataFrame:
    """Latest sample per series, missing values included.

    ``shown`` is the value as fixed-point text with three decimals, or 'N/A' for NULL or NaN.
    """
    latest = kept_with_missing.groupBy("metric", "labels_text").agg(
        F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value")
    )
    value = F.col("value")
    missing = value.isNull() | F.isnan(value)
    return latest.select(
        "metric",
        "labels_text",
        "ts",
        "value",
        F.when(missing, F.lit("N/A")).otherwise(F.format_string("%.3f", value)).alias("shown"),
    )


def live_series_count(kept_all: DataFrame, metric: str, step_seconds: int) -> DataFrame:
    """Distinct series of ``metric`` with a sample in each step; silent steps count 0.

    Ticks run from the bucket of the earliest to that of the latest sample of the whole input; they are
    generated from one aggregated row, so the grid grows with the time span, not with the data.
    """
    step = int(step_seconds)
    bounds = kept_all.agg(
        bucket_start(F.min("ts"), step).alias("lo"), bucket_start(F.max("ts"), step).alias("hi")
    )
    ticks = bounds.select(
        F.explode(
            F.sequence("lo", "hi", F.make_dt_interval(secs=F.lit(step)))
        ).alias("tick")
    )
    counts = (
        kept_all.where(F.col("metric") == metric)
        .withColumn("tick", bucket_start("ts", step))
        .groupBy("tick")
        .agg(F.count_distinct("labels_text").alias("live_series"))
    )
    return ticks.join(counts, "tick", "left").select(
        "tick", F.coalesce("live_series", F.lit(0)).cast("long").alias("live_series")
    )


def _window_starts(
    first_micros: Column, last_micros: Column, range_seconds: int, step_seconds: int
) -> Column:
    """Starts of every window [k*step, k*step + range) holding both instants (first <= last).

    k runs from the first window starting after ``last - range`` to the last one starting at or before
    ``first``; an empty range yields one candidate that the final filter removes.
    """
    step = int(step_seconds) * MICROS_PER_SECOND
    rng = int(range_seconds) * MICROS_PER_SECOND
    k_high = (first_micros - F.pmod(first_micros, F.lit(step))) / step
    shifted = last_micros - rng
    k_low = (shifted - F.pmod(shifted, F.lit(step))) / step + 1
    ks = F.sequence(k_low.cast("long"), F.greatest(k_low, k_high).cast("long"))
    return F.filter(
        F.transform(ks, lambda k: k * step), lambda w: (w <= first_micros) & (w + rng > last_micros)
    )


DAY_SECONDS = 86_400


def consecutive_pairs(kept: DataFrame, span_seconds: int) -> DataFrame:
    """Each sample with the previous sample of its series, for pairs less than ``span_seconds`` apart.

    Differences are taken inside (series, time block) partitions, blocks being at least a day and at
    least ``span_seconds`` long, so no task holds a whole series. The first sample of a block is paired
    with the last sample of the block before (a small per-block table); older predecessors are more
    than ``span_seconds`` away and never needed.
    """
    keys = series_keys(kept)
    block_micros = max(int(span_seconds), DAY_SECONDS) * MICROS_PER_SECOND
    micros = F.unix_micros("ts")
    rows = kept.select(
        *keys, "labels_text", micros.alias("t"), "value",
        ((micros - F.pmod(micros, F.lit(block_micros))) / block_micros).cast("long").alias("block"),
    )
    order = Window.partitionBy(*keys, "block").orderBy("t", "value")
    stepped = rows.select(
        *keys, "labels_text", "block", "t", "value",
        F.lag("t").over(order).alias("prev_t"),
        F.lag("value").over(order).alias("prev_value"),
    )
    # One row per (series, block), combined map-side: a small shuffle next to the samples' own.
    # Equal times within a series are stored copies, so max_by needs no tie-break.
    block_ends = rows.groupBy(*keys, "block").agg(
        F.max("t").alias("edge_t"), F.max_by("value", "t").alias("edge_value")
    ).select(*keys, (F.col("block") + 1).alias("block"), "edge_t", "edge_value")
    paired = stepped.join(block_ends, [*keys, "block"], "left").select(
        *keys, "labels_text", "t", "value",
        F.coalesce("prev_t", "edge_t").alias("prev_t"),
        F.when(F.col("prev_t").isNull(), F.col("edge_value"))
        .otherwise(F.col("prev_value"))
        .alias("prev_value"),
    )
    return paired.where(
        F.col("prev_t").isNotNull()
        & (F.col("t") - F.col("prev_t") < int(span_seconds) * MICROS_PER_SECOND)
    )


def counter_rate(kept: DataFrame, range_seconds: int, step_seconds: int) -> DataFrame:
    """Per-second growth of counters over windows [w, w+range), w a multiple of ``step``.

    Inside each window consecutive samples of a series add ``v2 - v1``, or ``v2`` when the counter fell
    (a reset); the sum is divided by the seconds from the window's first to its last sample. A window
    with fewer than two distinct sample times gives no row; nothing is extrapolated to the edges.

    Consecutive pairs are formed once (see ``consecutive_pairs``); each pair goes to the windows that
    hold both of its samples, and the windows are aggregated with a map-side combine. The samples
    inside a window are a consecutive run, so its first sample is the earliest pair start and its last
    sample the latest pair end.
    """
    keys = series_keys(kept)
    pairs = consecutive_pairs(kept, range_seconds)
    increase = (
        F.when(F.col("value") < F.col("prev_value"), F.col("value"))
        .otherwise(F.col("value") - F.col("prev_value"))
    )
    placed = pairs.select(
        *keys, "labels_text", "t", "prev_t", increase.alias("increase"),
        F.explode(_window_starts(F.col("prev_t"), F.col("t"), range_seconds, step_seconds)).alias("w"),
    )
    agg = placed.groupBy(*keys, "labels_text", "w").agg(
        F.sum("increase").alias("growth"),
        F.min("prev_t").alias("first_t"),
        F.max("t").alias("last_t"),
    )
    seconds = (F.col("last_t") - F.col("first_t")) / float(MICROS_PER_SECOND)
    return agg.where(F.col("last_t") > F.col("first_t")).select(
        *keys, "labels_text", F.timestamp_micros("w").alias("window_start"),
        (F.col("growth") / seconds).alias("rate"),
    )
