"""Writers for the layers: replay-safe batch appends, clustered appends and size-aware Parquet writes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numflow.functions.clock import utc_date, utc_hour_label
from numflow.sources.tables import RAW_PARTITIONS, SILVER_PARTITIONS

TARGET_FILE_BYTES = 128 * 1024 * 1024


def replace_partitions(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Write ``df`` so that exactly the partitions it holds are replaced; others are untouched.

    Used with a batch identity among the partition columns, a re-run of the same batch overwrites its
    own earlier (possibly partial) output instead of adding to it. An empty ``df`` changes nothing.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def with_batch_identity(
    rows: DataFrame, stream_id: str | Column, batch_id: int | Column
) -> DataFrame:
    """Add the ingestion date (from ``ingestion_ts``), stream and batch ids used as partition keys.

    The stored ``ingestion_hour`` is kept as given (it is the partition's hour, by definition); it is
    derived from ``ingestion_ts`` only when missing.
    """
    sid = stream_id if isinstance(stream_id, Column) else F.lit(stream_id)
    bid = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    out = rows.withColumn("ingestion_date", utc_date("ingestion_ts"))
    if "ingestion_hour" not in rows.columns:
        out = out.withColumn("ingestion_hour", utc_hour_label("ingestion_ts"))
    return out.withColumn("stream_id", sid.cast("string")).withColumn("batch_id", bid.cast("long"))


def write_layer_batch(
    rows: DataFrame, path: str, columns: Sequence[str], stream_id: str | Column, batch_id: int | Column
) -> None:
    """Replay-safe append of one or more ingest batches to a raw-layer folder.

    Several batches at once are brought together first: a batch whose rows lie in many input files would
    otherwise leave a file for each of them.
    """
    keyed = with_batch_identity(rows, stream_id, batch_id)
    if isinstance(batch_id, Column):
        keyed = keyed.hint("rebalance", *RAW_PARTITIONS)
    stored = [c for c in columns if c not in RAW_PARTITIONS]
    replace_partitions(keyed.select(*stored, *RAW_PARTITIONS), path, RAW_PARTITIONS)


def append_silver(rows: DataFrame, path: str, writer: int | None = None) -> None:
    """Append spelled rows, each file sorted by day then number (no global sort, no shuffle).

    ``rows`` carries ``transformation_date`` and the source ``ingestion_date`` and ``ingestion_hour``.
    The local sort starts with the partition column, so the file writer keeps it instead of re-sorting.
    Appends that run at the same time each need a ``writer`` number of their own: it names the folder that holds
    their files until the commit, and no append clears away another's.
    """
    apart = {"mapreduce.job.application.attempt.id": str(writer), "mapreduce.fileoutputcommitter.cleanup.skipped": "true"}
    ordered = rows.select(
        "number", "number_to_french", "transformation_ts", "ingestion_date", "ingestion_hour",
        *SILVER_PARTITIONS,
    ).sortWithinPartitions(*SILVER_PARTITIONS, "number")
    options = {} if writer is None else apart
    ordered.write.mode("append").options(**options).partitionBy(*SILVER_PARTITIONS).parquet(path)


def file_bytes(df: DataFrame) -> int | None:
    """Total size of the files a file-based DataFrame reads, or None when it is not a plain scan."""
    files = df.inputFiles()
    if not files:
        return None
    sizes = df.sparkSession.read.format("binaryFile").load(list(files)).agg(F.sum("length"))
    total = sizes.first()[0]
    return int(total) if total is not None else None


def sized_parquet_write(
    df: DataFrame,
    path: str,
    *,
    target_bytes: int = TARGET_FILE_BYTES,
    codec: str = "snappy",
    partitions: Sequence[str] = (),
    mode: str = "errorifexists",
) -> int:
    """Write Parquet with files near ``target_bytes``; returns the planned number of files.

    The input's on-disk size (Parquet in, Parquet out) fixes how many files are needed; partitions are
    merged down to that number without a shuffle, and ``maxRecordsPerFile`` splits any partition that
    would still exceed the target.
    """
    total = file_bytes(df)
    writer_df = df
    options = {"compression": codec}
    planned = None
    if total:
        rows = df.count()
        planned = max(1, math.ceil(total / target_bytes))
        if rows:
            per_row = total / rows
            options["maxRecordsPerFile"] = str(max(1, math.floor(target_bytes / per_row)))
        if df.rdd.getNumPartitions() > planned:
            writer_df = df.coalesce(planned)
    else:
        writer_df = df.hint("rebalance")
    writer = writer_df.write.mode(mode).options(**options)
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(path)
    return planned or writer_df.rdd.getNumPartitions()
