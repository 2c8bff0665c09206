"""Live interval aggregates over metric events, kept current as events stream in.

Counter totals and (approximate) distinct set members per metric and epoch-aligned window. Event time
is ``ts``; the watermark trails the latest time seen by three hours, so a window's state is dropped
once no more on-time events can reach it, and events older than the watermark may be left out of
these figures (never out of the tables they came from). Each micro-batch emits the windows it changed
(update mode); they are appended, keyed by batch, to a changelog folder, and a reader takes the latest
version of each window. State and progress live in the checkpoint, so a restart resumes. Both
aggregates are mergeable (a sum, a HyperLogLog++ sketch), so the state per window stays small.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from numflow.session import list_by_core
from numflow.sources.writers import replace_partitions

WATERMARK = "3 hours"


def interval_updates(
    events: DataFrame,
    kind: str,
    name: str,
    aggregate: Column,
    interval: str = "1 hour",
    watermark: str = WATERMARK,
) -> DataFrame:
    """Streaming aggregate of one kind of metric event per metric and tumbling window."""
    rows = events.where(F.col("kind") == kind).select(
        F.col("ts").cast("timestamp").alias("ts"), "metric", "value"
    )
    return (
        rows.withWatermark("ts", watermark)
        .groupBy("metric", F.window("ts", interval).alias("w"))
        .agg(aggregate.alias(name))
        .select("metric", F.col("w.start").alias("window_start"), name)
    )


def counter_updates(events: DataFrame, interval: str = "1 hour", watermark: str = WATERMARK) -> DataFrame:
    """Counter increments summed per metric and window."""
    return interval_updates(events, "counter", "total", F.sum("value"), interval, watermark)


def member_updates(
    events: DataFrame, interval: str = "1 hour", watermark: str = WATERMARK, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct set members per metric and window."""
    estimate = F.approx_count_distinct("value", rsd).cast("long")
    return interval_updates(events, "set", "members", estimate, interval, watermark)


def start_interval_stream(
    updates: DataFrame,
    changelog_path: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    trigger: str = "60 seconds",
) -> StreamingQuery:
    """Run a streaming interval aggregate; each batch's changed windows go to the changelog by batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(
            batch.withColumn("batch_id", F.lit(batch_id).cast("long")), changelog_path, ("batch_id",)
        )

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_stream_counters(
    events: DataFrame,
    changelog_path: str,
    checkpoint: str,
    *,
    interval: str = "1 hour",
    watermark: str = WATERMARK,
    available_now: bool = False,
    trigger: str = "60 seconds",
) -> StreamingQuery:
    """Start the live counter totals."""
    return start_interval_stream(
        counter_updates(events, interval, watermark),
        changelog_path,
        checkpoint,
        available_now=available_now,
        trigger=trigger,
    )


def start_stream_members(
    events: DataFrame,
    changelog_path: str,
    checkpoint: str,
    *,
    interval: str = "1 hour",
    watermark: str = WATERMARK,
    available_now: bool = False,
    trigger: str = "60 seconds",
) -> StreamingQuery:
    """Start the live distinct-member estimates of set metrics."""
    return start_interval_stream(
        member_updates(events, interval, watermark),
        changelog_path,
        checkpoint,
        available_now=available_now,
        trigger=trigger,
    )


def current_values(spark: SparkSession, changelog_path: str, name: str, data_type: str) -> DataFrame:
    """Latest value per (metric, window) from a changelog; none if no batch has written it yet."""
    schema = f"metric string, window_start timestamp, {name} {data_type}, batch_id bigint"
    try:
        log = list_by_core(spark).read.schema(schema).parquet(changelog_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], schema)
    return log.groupBy("metric", "window_start").agg(F.max_by(name, "batch_id").alias(name))


def current_totals(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Latest counter total per (metric, window)."""
    return current_values(spark, changelog_path, "total", "double")


def current_members(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Latest distinct-member estimate per (metric, window)."""
    return current_values(spark, changelog_path, "members", "bigint")
