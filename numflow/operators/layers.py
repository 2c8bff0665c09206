"""Operators over the raw, quarantine and silver layers: slicing, enrichment and layer reports.

Filters are written against stored columns or as timestamp ranges so that they reach the Parquet scan
(``PushedFilters``) or prune partition folders; aggregates are plain ``groupBy`` so Spark combines
map-side before shuffling.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from numflow.functions.clock import pad_hour, utc_date, utc_day_range, utc_instant
from numflow.functions.french import spell_french


def hour_slice(raw: DataFrame, day: str, hour: str | int) -> DataFrame:
    """Rows whose UTC ingestion date is ``day`` and whose stored hour label is ``hour``.

    The date test is a timestamp range on ``ingestion_ts`` (pushed to the scan); when the frame carries
    the ``ingestion_date`` partition column it is tested too, which prunes folders.
    """
    start, end = utc_day_range(day)
    cond = (
        (F.col("ingestion_ts") >= F.lit(start))
        & (F.col("ingestion_ts") < F.lit(end))
        & (F.col("ingestion_hour") == F.lit(pad_hour(hour)))
    )
    if "ingestion_date" in raw.columns:
        cond = cond & (F.col("ingestion_date") == F.lit(start.date()))
    return raw.where(cond)


def with_spelling(rows: DataFrame, number: str = "number") -> DataFrame:
    """Add ``number_to_french`` (NULL outside 0-9999)."""
    return rows.withColumn("number_to_french", spell_french(number))


def stamp_transformation(rows: DataFrame, run_time: str | datetime) -> DataFrame:
    """Add one ``transformation_ts`` for the whole run and its UTC date."""
    ts = F.lit(utc_instant(run_time)).cast("timestamp")
    return rows.withColumn("transformation_ts", ts).withColumn(
        "transformation_date", utc_date("transformation_ts")
    )


def spelled_number_counts(raw_slice: DataFrame) -> DataFrame:
    """Occurrences per distinct non-NULL number; the spelling is computed once per number."""
    counts = (
        raw_slice.where(F.col("number").isNotNull())
        .groupBy("number")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return counts.select("number", spell_french("number").alias("number_to_french"), "occurrences")


def with_ingestion_date(rows: DataFrame) -> DataFrame:
    """Add the UTC ingestion day unless the frame already carries it as a partition column."""
    if "ingestion_date" in rows.columns:
        return rows
    return rows.withColumn("ingestion_date", utc_date("ingestion_ts"))


def unspellable_numbers(raw: DataFrame) -> DataFrame:
    """Per ingestion day and stored hour: rows, and rows with no spelling by reason."""
    n = F.col("number")
    return (
        with_ingestion_date(raw)
        .groupBy("ingestion_date", "ingestion_hour")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(n < 0).cast("long").alias("negative_rows"),
            F.count_if(n > 9999).cast("long").alias("too_large_rows"),
            F.count_if(n.isNull()).cast("long").alias("null_rows"),
        )
    )


def hourly_layer_counts(raw: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Rows per (day, hour) in both layers and the rejected share.

    The layers are unioned with a side flag and aggregated once, instead of aggregating each and
    joining: one shuffle, combined map-side.
    """
    keys = ["ingestion_date", "ingestion_hour"]
    tagged = with_ingestion_date(raw).select(*keys, F.lit(1).alias("is_raw")).unionByName(
        with_ingestion_date(quarantine).select(*keys, F.lit(0).alias("is_raw"))
    )
    counts = tagged.groupBy(*keys).agg(
        F.sum("is_raw").cast("long").alias("raw_rows"),
        F.sum(1 - F.col("is_raw")).cast("long").alias("quarantine_rows"),
    )
    return counts.withColumn(
        "reject_share",
        F.col("quarantine_rows") / (F.col("raw_rows") + F.col("quarantine_rows")),
    )


def top_rejected_payloads(quarantine: DataFrame, k: int = 10) -> DataFrame:
    """Per ingestion day the ``k`` most frequent rejected payloads; ties by text, NULL last.

    The rank filter lets Spark insert a partial per-partition limit before the shuffle, so a day with
    millions of distinct payloads only moves ``k`` candidates per partition.
    """
    counts = (
        with_ingestion_date(quarantine)
        .groupBy("ingestion_date", "invalid_number")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    order = Window.partitionBy("ingestion_date").orderBy(
        F.col("occurrences").desc(), F.col("invalid_number").asc_nulls_last()
    )
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("ingestion_date", F.col("rank").cast("int").alias("rank"), "invalid_number", "occurrences")
    )


def number_frequency(raw: DataFrame) -> DataFrame:
    """Occurrences per (ingestion day, number); NULL numbers form their own group."""
    return (
        with_ingestion_date(raw)
        .groupBy("ingestion_date", "number")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def approx_distinct_numbers(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct numbers per ingestion day and hour."""
    return (
        with_ingestion_date(raw)
        .groupBy("ingestion_date", "ingestion_hour")
        .agg(F.approx_count_distinct("number", rsd).cast("long").alias("distinct_numbers"))
    )


def partition_row_counts(raw: DataFrame) -> DataFrame:
    """Rows per (ingestion day, stored hour) partition."""
    return (
        with_ingestion_date(raw)
        .groupBy("ingestion_date", "ingestion_hour")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def preview_rows(raw: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows by ingestion time then number (NULLs last), ranked 1..n.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and a merge of ``n`` rows per partition.
    """
    order = [F.col("ingestion_ts").asc_nulls_last(), F.col("number").asc_nulls_last()]
    top = raw.select("number", "ingestion_ts", "ingestion_hour").orderBy(*order).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int")
    )
    return ranked.select("rank", "number", "ingestion_ts", "ingestion_hour")


def as_of(raw: DataFrame, bound: str | datetime) -> DataFrame:
    """The append-only layer as it stood at ``bound``: rows stamped at or before it."""
    return raw.where(F.col("ingestion_ts") <= F.lit(utc_instant(bound)))


def as_of_batch(layer: DataFrame, stream_id: str, batch_id: int) -> DataFrame:
    """A lakehouse layer as one stream had written it up to and including micro-batch ``batch_id``.

    Both columns are partition columns of the layer, so the filter prunes folders. Rows of other
    streams are kept: their batches are numbered independently.
    """
    return layer.where((F.col("stream_id") != stream_id) | (F.col("batch_id") <= batch_id))
