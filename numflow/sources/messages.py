"""The message topic as a stream source with the broker source's fixed schema.

With ``bootstrap_servers`` the topic is read through Spark's Kafka source (which needs the
``spark-sql-kafka`` package on the classpath). Without it, the same records are read from a folder of
Parquet files that hold the seven source columns, which is how recorded topics are replayed and tested.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.sources.tables import MESSAGE_SCHEMA

DEFAULT_TOPIC = "numbers-in"


def read_messages(
    spark: SparkSession,
    *,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
    bootstrap_servers: str | None = None,
    path: str | None = None,
    file_glob: str | None = None,
    max_per_trigger: int | None = None,
    positions: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` from ``starting_offsets`` ('earliest' or 'latest').

    A recorded topic is the folder ``path``; ``file_glob`` (for example ``messages*.parquet``) picks its
    files when the folder holds other tables too. ``max_per_trigger`` caps a micro-batch: records for
    the broker source (``maxOffsetsPerTrigger``), files for a recorded topic (``maxFilesPerTrigger``).
    ``positions`` is a folder, best inside the stream's checkpoint, where 'latest' on a recorded topic keeps
    the end it found at the first start, so that a restart misses nothing that came in between.
    Extra ``options`` pass through to the source.
    """
    extra = dict(options or {})
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.options(**extra).load().select(*MESSAGE_SCHEMA.names)
    if path is None:
        raise ValueError("give bootstrap_servers or the path of a recorded topic")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    stream = reader.options(**extra).parquet(path).where(F.col("topic") == topic)
    if starting_offsets == "latest":
        stream = _after_first_end(spark, stream, path, file_glob, topic, positions)
    elif starting_offsets != "earliest":
        raise ValueError(f"unsupported starting position {starting_offsets!r}")
    return stream


def _after_first_end(
    spark: SparkSession,
    stream: DataFrame,
    path: str,
    file_glob: str | None,
    topic: str,
    positions: str | None,
) -> DataFrame:
    """Skip records present at the first start: keep offsets past each partition's end at that time.

    The ends are one row per topic partition, so they are read once and inlined as a literal map.
    """
    reader = spark.read.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    found = (
        reader.parquet(path)
        .where(F.col("topic") == topic)
        .groupBy("partition")
        .agg(F.max("offset").alias("end"))
    )
    if positions:
        found = _first_written(spark, found, positions)
    ends = found.collect()
    if not ends:
        return stream
    end_map = F.create_map(*[x for r in ends for x in (F.lit(r["partition"]), F.lit(r["end"]))])
    current_end = F.try_element_at(end_map, F.col("partition"))
    return stream.where(current_end.isNull() | (F.col("offset") > current_end))


def _first_written(spark: SparkSession, found: DataFrame, positions: str) -> DataFrame:
    """The ends that the first start wrote to ``positions``; this start writes its own if there are none.

    A row for no partition marks the write as complete, since a topic may have been empty then. A folder without
    any row is what an interrupted first start leaves; no record has been read under it.
    """
    schema = "partition int, end bigint"
    marked = found.unionByName(spark.createDataFrame([(-1, -1)], schema)).coalesce(1)
    marked.write.mode("ignore").parquet(positions)
    if spark.read.schema(schema).parquet(positions).isEmpty():
        marked.write.mode("append").parquet(positions)
    return spark.read.schema(schema).parquet(positions)
