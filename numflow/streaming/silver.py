"""Spelling as a stream: new raw rows reach the silver layer within minutes instead of after the hourly job.

The stream follows the files that ingestion appends to the raw layer. Compaction and repairs write beside those
files (see ``numflow.sources.revisions``), so the stream never takes their rows for new ones, and a file that it
has read may be deleted. Each micro-batch replaces its own folder, which makes a replayed batch exactly-once.

An hour is spelled either by this job or by the hourly one. Where both ran, or where ingestion had to write a batch
again that this job had already read, ``repair_silver`` puts the hour right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from numflow.functions.clock import utc_date
from numflow.operators.layers import with_spelling
from numflow.session import list_by_core
from numflow.sources.tables import LIVE_SILVER_PARTITIONS, RAW_FILE_SCHEMA, RAW_PARTITIONS, Lakehouse, stored_schema
from numflow.sources.writers import replace_partitions
from numflow.streaming.ingest import stream_id_for

#: A stream that was stopped for longer than this may take files that it missed for old ones and skip them.
LONGEST_STOP = "90d"


def appended_rows(spark: SparkSession, lake: Lakehouse, max_files: int | None = None) -> DataFrame:
    """The raw layer as a stream of the rows that ingestion appends, whatever hour they belong to."""
    reader = list_by_core(spark).readStream.schema(stored_schema(RAW_FILE_SCHEMA, RAW_PARTITIONS)).option("maxFileAge", LONGEST_STOP)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(lake.raw_path)


class SilverWriter:
    """``foreachBatch`` callback that stores the spelled rows of one micro-batch, replacing an earlier attempt."""

    def __init__(self, lake: Lakehouse, stream_id: str) -> None:
        self.lake = lake
        self.stream_id = stream_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumns({"stream_id": F.lit(self.stream_id), "batch_id": F.lit(batch_id).cast("long")})
        replace_partitions(keyed, self.lake.live_silver_path, LIVE_SILVER_PARTITIONS)


def start_live_spelling(
    spark: SparkSession,
    lake: Lakehouse,
    checkpoint: str,
    *,
    trigger: str = "60 seconds",
    available_now: bool = False,
    max_files: int | None = None,
    writer_class: type[SilverWriter] = SilverWriter,
) -> StreamingQuery:
    """Spell every row appended to the lake's raw layer; with ``available_now``, stop once all are spelled.

    The transformation time is the micro-batch's own, which the checkpoint keeps: a replayed batch gets it again.
    """
    rows = appended_rows(spark, lake, max_files).select("number", "ingestion_date", "ingestion_hour")
    stamped = with_spelling(rows).withColumn("transformation_ts", F.current_timestamp())
    stamped = stamped.withColumn("transformation_date", utc_date("transformation_ts"))
    writer = stamped.writeStream.foreachBatch(writer_class(lake, stream_id_for(spark, checkpoint)))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
