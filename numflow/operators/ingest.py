"""Ingest-side operators: type payloads, split valid from rejected, stamp and shape layer rows.

Every function is a DataFrame -> DataFrame projection or filter, so the same code serves a static table,
a micro-batch inside ``foreachBatch`` and a streaming frame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numflow.functions.clock import bucket_start, utc_date, utc_hour_label, utc_instant
from numflow.functions.payload import decode_payload, parse_number

RAW_COLUMNS = ("number", "ingestion_ts", "ingestion_hour")
QUARANTINE_COLUMNS = ("invalid_number", "ingestion_ts", "ingestion_hour")
# Where a layer row came from in the topic; stored beside the layer columns, NULL for other sources.
LINEAGE_COLUMNS = ("source_partition", "source_offset")


def _lineage(rows: DataFrame) -> list[str]:
    return [c for c in LINEAGE_COLUMNS if c in rows.columns]


def with_source_position(messages: DataFrame) -> DataFrame:
    """The payload with the record's topic partition and offset, named as the layers store them."""
    return messages.select(
        "value",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


def clock_column(clock: str | datetime | None) -> Column:
    """A caller's fixed clock as a timestamp literal, or the processing time when none is given.

    Inside a streaming query ``current_timestamp()`` is the micro-batch's time, recorded in the
    checkpoint, so a replayed batch gets the same stamp.
    """
    if clock is None:
        return F.current_timestamp()
    return F.lit(utc_instant(clock)).cast("timestamp")


def decoded(messages: DataFrame) -> DataFrame:
    """Only the payload, as text."""
    return messages.select(decode_payload("value").alias("value"))


def typed(messages: DataFrame, *keep: str) -> DataFrame:
    """Payload text and its typed value (NULL when rejected), plus any columns named in ``keep``."""
    return messages.select(
        decode_payload("value").alias("value"),
        *keep,
    ).withColumn("number", parse_number("value"))


def valid_rows(typed_rows: DataFrame) -> DataFrame:
    """Rows whose payload parsed; negative and out-of-spelling-range numbers stay."""
    return typed_rows.where(F.col("number").isNotNull())


def invalid_rows(typed_rows: DataFrame) -> DataFrame:
    """The exact complement of :func:`valid_rows`, NULL and empty payloads included."""
    return typed_rows.where(F.col("number").isNull())


def stamp_ingestion(rows: DataFrame, clock: str | datetime | None = None) -> DataFrame:
    """Add ``ingestion_ts``: one clock for all rows of a batch."""
    return rows.withColumn("ingestion_ts", clock_column(clock))


def with_partition_keys(rows: DataFrame, ts: str = "ingestion_ts") -> DataFrame:
    """Add the UTC day and two-digit hour that the raw layers are partitioned by."""
    return rows.withColumn("ingestion_date", utc_date(ts)).withColumn(
        "ingestion_hour", utc_hour_label(ts)
    )


def shape_raw(accepted: DataFrame) -> DataFrame:
    """Raw-layer columns of accepted rows (drops the payload text), with lineage when present."""
    return accepted.select(*RAW_COLUMNS, *_lineage(accepted))


def shape_quarantine(rejected: DataFrame) -> DataFrame:
    """Quarantine rows: the payload text, unchanged, renamed ``invalid_number``; lineage when present."""
    return rejected.select(
        F.col("value").alias("invalid_number"), "ingestion_ts", "ingestion_hour", *_lineage(rejected)
    )


def routed(typed_rows: DataFrame) -> DataFrame:
    """Per record, which layer it goes to; exactly one of ``number``/``invalid_number`` is set."""
    accepted = F.col("number").isNotNull()
    return typed_rows.select(
        *[c for c in typed_rows.columns if c not in ("value", "number")],
        F.when(accepted, F.lit("raw")).otherwise(F.lit("quarantine")).alias("destination"),
        "number",
        F.when(~accepted, F.col("value")).alias("invalid_number"),
    )


def batch_totals(typed_rows: DataFrame) -> DataFrame:
    """One row: the batch clock (``ts``), valid, invalid and total counts; zeros for an empty batch.

    The clock is the rows' ``ingestion_ts`` (one value per batch); an empty batch has no rows to take it
    from and reports the current time.
    """
    accepted = F.col("number").isNotNull()
    return typed_rows.agg(
        F.coalesce(F.max("ingestion_ts"), F.current_timestamp()).alias("ts"),
        F.count_if(accepted).cast("long").alias("valid"),
        F.count_if(~accepted).cast("long").alias("invalid"),
    ).withColumn("total", F.col("valid") + F.col("invalid"))


def reconciliation(typed_rows: DataFrame) -> DataFrame:
    """Conservation check of routing: input = valid + invalid, with the reasons split out."""
    accepted = F.col("number").isNotNull()
    summary = typed_rows.agg(
        F.count(F.lit(1)).cast("long").alias("input_rows"),
        F.count_if(accepted).cast("long").alias("valid_rows"),
        F.count_if(~accepted).cast("long").alias("invalid_rows"),
        F.count_if(F.col("value").isNull()).cast("long").alias("null_payload_rows"),
        F.count_if(accepted & ~F.col("number").between(0, 9999))
        .cast("long")
        .alias("out_of_range_rows"),
    )
    return summary.withColumn(
        "balanced", (F.col("valid_rows") + F.col("invalid_rows")) == F.col("input_rows")
    )


def producer_reject_share(typed_rows: DataFrame) -> DataFrame:
    """Per producer key (NULL for keyless records): records, rejected records and the rejected share.

    Aggregates combine map-side, so a producer that sends a large share of all records still reaches
    the shuffle as one partial row per input partition.
    """
    rejected = F.col("number").isNull()
    counts = typed_rows.groupBy(F.col("key").cast("string").alias("producer_key")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(rejected).cast("long").alias("rejected"),
    )
    return counts.withColumn("reject_share", F.col("rejected") / F.col("records"))


def redeliveries(messages: DataFrame) -> DataFrame:
    """Per topic partition: records delivered, distinct offsets, and records delivered more than once."""
    per_offset = messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("copies").cast("long").alias("records"),
        F.count(F.lit(1)).alias("offsets"),
        F.sum(F.col("copies") - 1).cast("long").alias("redelivered"),
    )


def partition_balance(messages: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per topic partition and producer-time bucket: records, payload bytes and distinct producer keys.

    One combined aggregate (the distinct keys are counted in Spark's two-step distinct aggregation),
    so a hot key or partition does not gather its records into one task.
    """
    return (
        messages.withColumn("bucket_start", bucket_start("timestamp", bucket_seconds))
        .groupBy("topic", "partition", "bucket_start")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("payload_bytes"),
            F.count_distinct("key").alias("producer_keys"),
        )
    )
