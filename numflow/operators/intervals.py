"""Interval aggregates over metric events, in the manner of a statsd collector.

Windows are epoch-aligned ``[k*I, (k+1)*I)`` buckets of the event time; all hosts are merged and every
received event counts, repeats included. Bucketing is integer arithmetic, so one ``groupBy`` does the
work and Spark combines partial aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from numflow.functions.clock import bucket_start
from numflow.session import shared_root

# Percentiles reported for timings, in hundredths of a percent so that ranks are exact integers.
TIMING_PERCENTILES = (5000, 9000, 9900, 9990, 9995, 10000)


def _of_kind(events: DataFrame, kind: str, interval_seconds: int) -> DataFrame:
    return events.where(F.col("kind") == kind).withColumn(
        "window_start", bucket_start("ts", interval_seconds)
    )


def interval_counters(events: DataFrame, interval_seconds: int) -> DataFrame:
    """Sum of counter increments per metric and window (NULL when every value is NULL)."""
    return (
        _of_kind(events, "counter", interval_seconds)
        .groupBy("metric", "window_start")
        .agg(F.sum("value").alias("total"))
    )


def interval_gauges(events: DataFrame, interval_seconds: int) -> DataFrame:
    """Last gauge reading per metric and window; ties on time go to the larger value.

    Readings are first reduced to the largest per exact time, so the latest one is a plain ``max_by``
    and both steps stay hash aggregations.
    """
    per_time = (
        _of_kind(events, "gauge", interval_seconds)
        .where(F.col("value").isNotNull())
        .groupBy("metric", "window_start", "ts")
        .agg(F.max("value").alias("value"))
    )
    return per_time.groupBy("metric", "window_start").agg(F.max_by("value", "ts").alias("value"))


def interval_sets(events: DataFrame, interval_seconds: int) -> DataFrame:
    """Distinct non-NULL members per set metric and window."""
    return (
        _of_kind(events, "set", interval_seconds)
        .groupBy("metric", "window_start")
        .agg(F.count_distinct("value").alias("members"))
    )


def approx_interval_sets(events: DataFrame, interval_seconds: int, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct members; mergeable, so it also runs on streams."""
    return (
        _of_kind(events, "set", interval_seconds)
        .groupBy("metric", "window_start")
        .agg(F.approx_count_distinct("value", rsd).cast("long").alias("members"))
    )


def _nearest_ranks(total: Column) -> Column:
    """Array of (p, rank) for the reported percentiles: rank = ceil(p * N / 100), at least 1."""
    entries = []
    for p in TIMING_PERCENTILES:
        scaled = total * p + 9999
        rank = (scaled - F.pmod(scaled, F.lit(10000))) / 10000
        entries.append(
            F.struct(
                F.lit(p / 100.0).alias("p"),
                F.greatest(F.lit(1).cast("long"), rank.cast("long")).alias("rank"),
            )
        )
    return F.array(*entries)


def interval_percentiles(events: DataFrame, interval_seconds: int) -> DataFrame:
    """Exact nearest-rank percentiles of timings per metric and window.

    The smallest value ``v`` with at least ``p%`` of the window's ``N`` values ``<= v``, i.e. rank
    ``ceil(p*N/100)``; every value counts, with no cap on N.

    A window may hold a large share of all events, so its values are never ordered in one task:

    1. values are counted per distinct value (combined map-side);
    2. the distinct values are range-partitioned on (metric, window, value), so a large window spans
       several ordered slices, and each slice's count is totalled;
    3. a running sum over the slice totals (a few rows per window) gives each slice's offset and
       tells which slice holds each wanted rank;
    4. only inside those slices are the values ordered, and the value at the rank is picked.
    """
    timings = _of_kind(events, "timing", interval_seconds).where(F.col("value").isNotNull())
    group = ["metric", "window_start"]
    per_value = timings.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
    # The slice numbers are read twice (totals and in-slice ranks), so they are fixed once: the
    # range-partitioned values are checkpointed to the shared checkpoint folder.
    shared_root(events.sparkSession)
    sliced = (
        per_value.repartitionByRange(*group, "value")
        .withColumn("slice", F.spark_partition_id())
        .checkpoint()
    )
    slices = sliced.groupBy(*group, "slice").agg(F.sum("n").alias("slice_rows"))
    by_slice = Window.partitionBy(*group).orderBy("slice")
    upto = by_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = slices.select(
        *group,
        "slice",
        "slice_rows",
        (F.sum("slice_rows").over(upto) - F.col("slice_rows")).alias("before"),
        F.sum("slice_rows").over(Window.partitionBy(*group)).alias("total"),
    )
    ranks = placed.select(
        *group, "slice", "slice_rows", "before", F.explode(_nearest_ranks(F.col("total"))).alias("t")
    )
    rank = F.col("t.rank")
    wanted = ranks.where(
        (rank > F.col("before")) & (rank <= F.col("before") + F.col("slice_rows"))
    ).select(*group, "slice", F.col("t.p").alias("p"), (rank - F.col("before")).alias("local_rank"))
    in_slice = Window.partitionBy(*group, "slice").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = sliced.select(
        *group, "slice", "value", F.sum("n").over(in_slice).alias("upto"), "n"
    )
    hits = ranked.join(wanted, [*group, "slice"]).where(
        (F.col("local_rank") > F.col("upto") - F.col("n")) & (F.col("local_rank") <= F.col("upto"))
    )
    return hits.select(*group, "p", "value")


def approx_interval_percentiles(
    events: DataFrame, interval_seconds: int, accuracy: int = 1000
) -> DataFrame:
    """Approximate timing percentiles (Greenwald-Khanna sketch, rank error about N/accuracy).

    The maximum (p100) is exact. The sketch is bounded in size whatever the window's volume; the
    default accuracy keeps the rank error near 0.1% of N, ten times inside a 1% budget.
    """
    timings = _of_kind(events, "timing", interval_seconds).where(F.col("value").isNotNull())
    fractions = [p / 10000.0 for p in TIMING_PERCENTILES if p < 10000]
    agg = timings.groupBy("metric", "window_start").agg(
        F.percentile_approx("value", fractions, accuracy).alias("q"),
        F.max("value").alias("top"),
    )
    entries = [
        F.struct(F.lit(p / 100.0).alias("p"), F.col("q")[i].alias("value"))
        for i, p in enumerate(TIMING_PERCENTILES[:-1])
    ] + [F.struct(F.lit(100.0).alias("p"), F.col("top").alias("value"))]
    return agg.select("metric", "window_start", F.explode(F.array(*entries)).alias("e")).select(
        "metric", "window_start", F.col("e.p").alias("p"), F.col("e.value").alias("value")
    )
