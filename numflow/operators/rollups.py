"""Small hourly summaries of metric events that can be merged, so that the events themselves need not be kept.

A summary holds sums, the last reading, and two sketches: one estimates how many distinct members a set had, the
other the percentiles of timings. Its size does not depend on how many events it covers. Summaries of one hour
add up: events that arrive late are summarised on their own and stored beside the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.functions.clock import bucket_start, utc_date
from numflow.operators.intervals import TIMING_PERCENTILES
from numflow.session import list_by_core
from numflow.sources.writers import replace_partitions

#: Sketch sizes: about 0.8 percent error for members, and ranks within about 0.2 percent for timings.
MEMBER_BITS, TIMING_SIZE = 14, 2000
SUMMARY = (
    "metric string, kind string, hour timestamp, events long, total double, last struct<ts:timestamp,value:double>, "
    "members binary, timings binary, most double, load string"
)
KEYS = ("metric", "kind", "hour")


def hourly_summaries(events: DataFrame) -> DataFrame:
    """One summary per metric, kind and hour of the events; NaN and NULL values count as no event."""
    value, kind = F.col("value"), F.col("kind")
    known = events.where(value.isNotNull() & ~F.isnan(value)).withColumn("hour", bucket_start("ts", 3600))
    # Adding 0.0 turns -0.0 into 0.0, which is the same member.
    return known.groupBy(*KEYS).agg(
        F.count("*").alias("events"),
        F.sum("value").alias("total"),
        F.max(F.struct("ts", "value")).alias("last"),
        F.hll_sketch_agg(F.when(kind == "set", (value + 0.0).cast("string")), MEMBER_BITS).alias("members"),
        F.kll_sketch_agg_double(F.when(kind == "timing", value), TIMING_SIZE).alias("timings"),
        F.max("value").alias("most"),
    )


def store_summaries(events: DataFrame, path: str, load: str) -> None:
    """Add the summaries of some events to the table at ``path``.

    ``load`` names these events, for example by their batch: running the same load again replaces what it stored.
    """
    replace_partitions(hourly_summaries(events).withColumn("load", F.lit(load)), path, ["load"])


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """All stored summaries; an hour has one for every load that brought events of it."""
    return list_by_core(spark).read.schema(SUMMARY).parquet(path)


def daily_figures(summaries: DataFrame) -> DataFrame:
    """Per metric, kind and UTC day, the figures that fit the kind, from the summaries alone."""
    merged = summaries.groupBy("metric", "kind", utc_date("hour").alias("day")).agg(
        F.sum("events").alias("events"),
        F.sum("total").alias("total"),
        F.max("last").alias("last"),
        F.hll_union_agg("members").alias("members"),
        F.kll_merge_agg_double("timings", TIMING_SIZE).alias("timings"),
        F.max("most").alias("most"),
    )

    def of_kind(kind: str, column):
        return F.when(F.col("kind") == kind, column)

    ranks = {p: "p" + f"{p / 100:g}".replace(".", "_") for p in TIMING_PERCENTILES[:-1]}
    return merged.select(
        "metric",
        "kind",
        "day",
        "events",
        of_kind("counter", F.col("total")).alias("total"),
        of_kind("gauge", F.col("last.value")).alias("last"),
        of_kind("set", F.hll_sketch_estimate("members")).alias("members"),
        *[of_kind("timing", F.kll_sketch_get_quantile_double("timings", F.lit(p / 10000))).alias(name) for p, name in ranks.items()],
        of_kind("timing", F.col("most")).alias("p100"),
    )
