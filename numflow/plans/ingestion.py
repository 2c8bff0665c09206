"""Ingest jobs over a folder of tables: the message topic is ``<tables_dir>/messages.parquet``.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a DataFrame. Jobs that
stream write into a fresh folder under the cluster's shared checkpoint root and return what they
wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.functions.sql import create_sql_functions
from numflow.operators import ingest as ops
from numflow.operators import repair
from numflow.session import fresh_dir, read_table, stream_path
from numflow.sources.messages import DEFAULT_TOPIC, read_messages
from numflow.sources.tables import MESSAGE_SCHEMA, RAW_SCHEMA, Lakehouse
from numflow.streaming.ingest import BatchRouter, ingest_available, stamped_records, start_ingest

MESSAGES = "messages"


def messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded topic as a table."""
    return read_table(spark, tables_dir, MESSAGES)


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's payload as text, nothing else."""
    return ops.decoded(messages_table(spark, tables_dir))


def type_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload text and its 32-bit value under the ingest rule (NULL when rejected)."""
    return ops.typed(messages_table(spark, tables_dir))


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload is accepted, with the payload text and its value."""
    return ops.valid_rows(ops.typed(messages_table(spark, tables_dir)))


def invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload text of the messages that are rejected, NULL and empty payloads included."""
    return ops.invalid_rows(ops.typed(messages_table(spark, tables_dir))).select("value")


# Example replay clock: rejected records re-shaped as if a batch had run at this time.
REPLAY_CLOCK = datetime.fromisoformat("2024-11-25T12:34:56+00:00")


def shape_quarantine(
    spark: SparkSession, tables_dir: str, clock: str | datetime | None = REPLAY_CLOCK
) -> DataFrame:
    """Rejected messages as quarantine rows stamped with ``clock`` (processing time when None)."""
    rejected = ops.invalid_rows(ops.typed(messages_table(spark, tables_dir)))
    stamped = ops.with_partition_keys(ops.stamp_ingestion(rejected, clock))
    return ops.shape_quarantine(stamped)


def stamp_ingestion(
    spark: SparkSession, tables_dir: str, clock: str | datetime | None = REPLAY_CLOCK
) -> DataFrame:
    """Typed messages stamped with one ingestion clock."""
    return ops.stamp_ingestion(ops.typed(messages_table(spark, tables_dir)), clock)


def route_batch(
    spark: SparkSession, tables_dir: str, clock: str | datetime | None = None
) -> DataFrame:
    """Route the whole topic as one batch through the ingest router and read back where each record
    went: raw (with its number) or quarantine (with its payload), by topic partition and offset.

    The batch is stamped with one ``clock`` (now, by default) shared by both layer writes.
    """
    lake = Lakehouse(fresh_dir(spark, "route-batch"))
    stamp = clock if clock is not None else datetime.now(timezone.utc)
    batch = stamped_records(messages_table(spark, tables_dir), stamp)
    BatchRouter(lake, "route-batch")(batch, 0)
    raw = lake.raw(spark).select(
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        F.lit("raw").alias("destination"),
        "number",
        F.lit(None).cast("string").alias("invalid_number"),
    )
    rejected = lake.quarantine(spark).select(
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        F.lit("quarantine").alias("destination"),
        F.lit(None).cast("int").alias("number"),
        "invalid_number",
    )
    return raw.unionByName(rejected)


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages in against rows routed to each layer, with the reasons split out."""
    return ops.reconciliation(ops.typed(messages_table(spark, tables_dir)))


def producer_reject_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected share of each producer's records, for finding producers that send bad payloads."""
    return ops.producer_reject_share(ops.typed(messages_table(spark, tables_dir), "key"))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the topic delivered more than once, per partition (what replay-safety must absorb)."""
    return ops.redeliveries(messages_table(spark, tables_dir))


def topic_partition_balance(spark: SparkSession, tables_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Records, payload bytes and distinct producer keys per topic partition and hour of producer time."""
    return ops.partition_balance(messages_table(spark, tables_dir), bucket_seconds)


def ingest_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest batch, how far the producer times of its records lie behind the batch's processing time."""
    return repair.ingest_delay(messages_table(spark, tables_dir), read_table(spark, tables_dir, "ingest_offsets"))


def sql_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse and spell every message's payload with one SQL statement that calls both functions by name."""
    create_sql_functions(spark)
    statement = """
        SELECT partition, offset, number, spell_french(number) AS number_to_french
        FROM (SELECT partition, offset, parse_payload(CAST(value AS STRING)) AS number FROM {messages})
    """
    return spark.sql(statement, messages=messages_table(spark, tables_dir))


def source_messages(
    spark: SparkSession,
    tables_dir: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to the recorded topic, deliver everything available into a Parquet sink, read it back."""
    out = fresh_dir(spark, "source-messages")
    stream = read_messages(
        spark, topic=topic, starting_offsets=starting_offsets, path=stream_path(tables_dir, "messages")
    )
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{out}/data")


def _ingest_into_new_lake(
    spark: SparkSession, tables_dir: str, label: str, max_per_trigger: int | None = None
) -> Lakehouse:
    root = fresh_dir(spark, label)
    lake = Lakehouse(f"{root}/lake")
    messages = read_messages(
        spark, path=stream_path(tables_dir, "messages"), max_per_trigger=max_per_trigger
    )
    ingest_available(spark, messages, lake, f"{root}/checkpoint")
    return lake


def ingest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic through the ingest router; the raw table it leaves behind."""
    lake = _ingest_into_new_lake(spark, tables_dir, "ingest")
    return lake.raw(spark).select(*RAW_SCHEMA.names)


def scheduled_ingest(
    spark: SparkSession,
    tables_dir: str,
    run_once: bool = True,
    trigger: str = "60 seconds",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Run-once (backfill) mode of the scheduled ingest; the raw table it leaves behind.

    With ``run_once=False`` the stream keeps running on ``trigger`` and this returns the raw table as it
    grows; stop it through ``spark.streams``.
    """
    if run_once:
        lake = _ingest_into_new_lake(spark, tables_dir, "scheduled-ingest", max_per_trigger)
        return lake.raw(spark).select(*RAW_SCHEMA.names)
    root = fresh_dir(spark, "scheduled-ingest")
    lake = Lakehouse(f"{root}/lake")
    messages = read_messages(
        spark, path=stream_path(tables_dir, "messages"), max_per_trigger=max_per_trigger
    )
    start_ingest(spark, messages, lake, f"{root}/checkpoint", trigger=trigger)
    return lake.raw(spark).select(*RAW_SCHEMA.names)


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch valid, invalid and total counts published by the ingest router."""
    lake = _ingest_into_new_lake(spark, tables_dir, "batch-counts")
    return lake.batch_metrics(spark).select("stream_id", "batch_id", "ts", "valid", "invalid", "total")
