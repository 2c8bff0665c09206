"""As-of match: each event with the values that other metrics of the same host last had."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from numflow.functions.clock import MICROS_PER_SECOND


def last_reported(
    events: DataFrame, metric: str, value_name: str, others: Mapping[str, str], lookback_seconds: int = 3600
) -> DataFrame:
    """One row ``(ts, host, value_name, *others)`` per event of ``metric``, repeated ones kept.

    ``others`` maps column names to metrics. Each holds the value of that metric's latest event of the host, at
    most ``lookback_seconds`` before the event and not after it; the largest of several at that time; else NULL.
    NaN values count as no event.

    Events meet in blocks of time as long as the lookback. A block needs, apart from its own readings, only those
    of the block before, so these are copied once, and a host that sends a large share of all events is spread
    over as many tasks as it has blocks.
    """
    reach = lookback_seconds * MICROS_PER_SECOND
    stamp = F.unix_micros("ts")
    known = events.where(F.col("value").isNotNull() & ~F.isnan("value")).select("host", "metric", "value", stamp.alias("at"))
    block = F.floor(F.col("at") / reach)
    wanted = known.where(F.col("metric") == metric).withColumn("block", block).withColumn("asks", F.lit(1))
    readings = known.where(F.col("metric").isin(list(others.values()))).groupBy("host", "metric", "at").agg(F.max("value").alias("value"))
    copies = readings.withColumn("block", F.explode(F.array(block, block + 1))).withColumn("asks", F.lit(0))

    before = Window.partitionBy("host", "block").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    latest = {
        name: F.last(F.when((F.col("asks") == 0) & (F.col("metric") == other), F.struct("at", "value")), ignorenulls=True).over(before)
        for name, other in others.items()
    }
    matched = wanted.unionByName(copies.select(*wanted.columns)).withColumns(latest).where("asks = 1")
    found = [F.when(F.col("at") - F.col(f"{name}.at") <= reach, F.col(f"{name}.value")).alias(name) for name in others]
    return matched.select(F.timestamp_micros("at").alias("ts"), "host", F.col("value").alias(value_name), *found)
