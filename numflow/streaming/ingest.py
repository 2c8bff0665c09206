"""The ingest stream: type each message, route it to the raw or quarantine layer, publish batch counts.

Per micro-batch (``foreachBatch``) the typed batch is persisted once and then:

1. accepted rows replace the raw layer's partitions of this (stream, batch);
2. rejected payloads replace the quarantine layer's partitions of this (stream, batch);
3. one metrics row (valid, invalid, total) replaces this batch's metrics partition.

Every write is keyed by the batch, so when Spark re-runs a batch after a failure (for example between
steps 1 and 2) the re-run overwrites its partial output: each record ends up in exactly one layer once.
The metrics row is written last, so published counts always describe data that is already in place.
Offsets and the batch's processing time live in the checkpoint, so a restart resumes where it stopped
and a replayed batch keeps its original ``ingestion_ts``.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from numflow.functions.clock import utc_hour_label
from numflow.operators.ingest import (
    batch_totals,
    invalid_rows,
    shape_quarantine,
    shape_raw,
    stamp_ingestion,
    typed,
    valid_rows,
    with_source_position,
)
from numflow.sources import writers
from numflow.sources.tables import RAW_PARTITIONS, Lakehouse, add_partitions

DEFAULT_TRIGGER = "60 seconds"


def stream_id_for(spark: SparkSession, checkpoint: str) -> str:
    """The stream id that belongs to a checkpoint: created on first use, then read back.

    The marker is written with ``mode("ignore")``, which leaves an existing one untouched. A marker without
    a row is what an interrupted first start leaves; no batch can have run under it, so it gets an id now.
    """
    marker = f"{checkpoint}/stream_id"
    candidate = spark.createDataFrame([(uuid.uuid4().hex,)], "stream_id string").coalesce(1)
    candidate.write.mode("ignore").parquet(marker)
    stored = spark.read.schema("stream_id string").parquet(marker)
    if stored.isEmpty():
        candidate.write.mode("append").parquet(marker)
        stored = spark.read.schema("stream_id string").parquet(marker)
    return stored.first()[0]


def stamped_stream(messages: DataFrame) -> DataFrame:
    """The payload bytes and topic position with the micro-batch's clock and hour, per record.

    The clock is taken in the streaming plan, where it is the batch's recorded processing time; the
    payload is typed inside the batch (see ``BatchRouter.typed_batch``).
    """
    return stamped_records(messages)


def stamped_records(messages: DataFrame, clock: str | datetime | None = None) -> DataFrame:
    """Payload and topic position of each record, stamped with ``clock`` (processing time if None)."""
    rows = stamp_ingestion(with_source_position(messages), clock)
    return rows.withColumn("ingestion_hour", utc_hour_label("ingestion_ts"))


class BatchRouter:
    """``foreachBatch`` callback that routes one micro-batch to the two layers and records its counts.

    ``tables`` names the catalog tables of the layers (see ``create_tables``); each batch's partitions are
    added to them, so that readers by name see the batch too.
    """

    def __init__(self, lake: Lakehouse, stream_id: str, tables: dict[str, str] | None = None):
        self.lake = lake
        self.stream_id = stream_id
        self.tables = tables or {}

    def publish(self, layer: str, rows: DataFrame, batch_id: int) -> None:
        """Add the batch's partitions to the layer's catalog table; a batch has one clock, so one at most."""
        if layer in self.tables:
            keyed = writers.with_batch_identity(rows, self.stream_id, batch_id)
            add_partitions(rows.sparkSession, self.tables[layer], keyed.select(*RAW_PARTITIONS))

    def write_raw(self, rows: DataFrame, batch_id: int) -> None:
        accepted = shape_raw(valid_rows(rows))
        writers.write_layer_batch(
            accepted, self.lake.raw_path, accepted.columns, self.stream_id, batch_id
        )
        self.publish("raw", accepted, batch_id)

    def write_quarantine(self, rows: DataFrame, batch_id: int) -> None:
        rejected = shape_quarantine(invalid_rows(rows))
        writers.write_layer_batch(
            rejected, self.lake.quarantine_path, rejected.columns, self.stream_id, batch_id
        )
        self.publish("quarantine", rejected, batch_id)

    def write_counts(self, rows: DataFrame, batch_id: int) -> None:
        counts = batch_totals(rows).select(
            "ts",
            "valid",
            "invalid",
            "total",
            F.lit(self.stream_id).alias("stream_id"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        writers.replace_partitions(counts, self.lake.metrics_path, ("stream_id", "batch_id"))

    def typed_batch(self, batch: DataFrame) -> DataFrame:
        """Type the batch's payloads where its records are: no shuffle.

        Parallelism comes from the source; for a topic with few partitions, the broker source's
        ``minPartitions`` option (passed through ``read_messages(options=...)``) splits offset ranges.
        """
        return typed(batch, *[c for c in batch.columns if c != "value"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.typed_batch(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.write_raw(rows, batch_id)
            self.write_quarantine(rows, batch_id)
            self.write_counts(rows, batch_id)
        finally:
            rows.unpersist()


def start_ingest(
    spark: SparkSession,
    messages: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    query_name: str | None = None,
    router_class: type[BatchRouter] = BatchRouter,
    tables: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start routing a message stream into ``lake``, and into its catalog ``tables`` if they are given.

    ``trigger`` is the processing-time interval (one minute by default); ``available_now`` processes
    everything available, in as many batches as the source's per-trigger cap allows, and stops.
    """
    router = router_class(lake, stream_id_for(spark, checkpoint), tables)
    writer = (
        stamped_stream(messages)
        .writeStream.foreachBatch(router)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def ingest_available(
    spark: SparkSession,
    messages: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    router_class: type[BatchRouter] = BatchRouter,
) -> StreamingQuery:
    """Process everything available now, then stop (backfills and tests)."""
    query = start_ingest(
        spark, messages, lake, checkpoint, available_now=True, router_class=router_class
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
