"""Corrected or compacted hours of the stored layers, switched over in one step.

Ingestion and spelling only ever append. A job that has to change stored hours writes their new rows beside the
old ones and then adds one file to a log that says which hours now read from where. Readers of the lake follow the
log, so they see all old rows until that moment and all new rows from then on, in every layer that the job
changes. A job that dies earlier has changed nothing and can simply run again. Old files are never touched; once
no reader needs them any more, the storage's own retention can remove them.

An entry names one hour of one layer, the folder of its new rows, and the latest stamp of the rows it replaces:
rows that ingestion or a spelling run adds to the hour later are read as well. Without a stamp the entry replaces
the hour for good, and its old files are not even opened. One repair runs at a time; ingestion may go on.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from numflow.session import list_by_core

HOUR = ("ingestion_date", "ingestion_hour")
#: Columns that ``with_files`` adds: the file a row lies in, its size, and the row's place in it.
FILE_FIELDS = [StructField("file_name", StringType()), StructField("file_bytes", LongType()), StructField("file_row", LongType())]
FILE_COLUMNS = [field.name for field in FILE_FIELDS]
LOG_SCHEMA = (
    "layer string, ingestion_date date, ingestion_hour string, replaced_until timestamp, revision string, number long"
)


def with_files(stored: DataFrame) -> DataFrame:
    """Rows as read from files, with the file that each lies in."""
    places = (F.col("_metadata.file_path"), F.col("_metadata.file_size"), F.col("_metadata.row_index"))
    return stored.select("*", *[place.alias(name) for place, name in zip(places, FILE_COLUMNS)])


@dataclass(frozen=True)
class Change:
    """New rows for some hours of a layer, and a list of all these hours with ``replaced_until``.

    An hour may be left without rows. If the rows have a column ``piece``, each piece of an hour becomes one
    file; otherwise hours are split by size.
    """

    rows: DataFrame
    hours: DataFrame


def log_path(root: str) -> str:
    return f"{root}/revisions/log"


def rows_path(root: str, layer: str) -> str:
    return f"{root}/revisions/{layer}"


def hour_key(*columns: str) -> Column:
    """Partition columns as one text, for a test against a list that prunes folders."""
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def replaced_hours(rows: DataFrame, stamp: str) -> DataFrame:
    """The hours in ``rows`` with the latest stamp of each, as ``Change`` wants them."""
    return rows.groupBy(*HOUR).agg(F.max(stamp).alias("replaced_until"))


def revise(spark: SparkSession, root: str, changes: Mapping[str, Change]) -> str:
    """Write the new rows of all layers, then switch all their hours over with one file; returns the revision's id."""
    revision = uuid.uuid4().hex
    entries = None
    for layer, change in changes.items():
        rows = change.rows.withColumn("revision", F.lit(revision))
        if "piece" in rows.columns:
            rows = rows.repartition(*HOUR, "piece")
        else:
            rows = rows.hint("rebalance", *HOUR).withColumn("piece", F.lit(0))
        writer = rows.write.mode("append").option("compression", "snappy").partitionBy("revision", *HOUR, "piece")
        writer.parquet(rows_path(root, layer))
        named = change.hours.select(F.lit(layer).alias("layer"), *HOUR, "replaced_until")
        entries = named if entries is None else entries.unionByName(named)
    switch(spark, root, revision, entries)
    return revision


def switch(spark: SparkSession, root: str, revision: str, entries: DataFrame) -> None:
    """Make the revision's rows the current ones. A single file appears, or none: there is no state in between."""
    number = read_log(spark, root).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
    stamped = entries.select("*", F.lit(revision).alias("revision"), F.lit(number).cast("long").alias("number"))
    stamped.coalesce(1).write.mode("append").parquet(log_path(root))


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """All entries ever made; none if nothing was revised."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def current(spark: SparkSession, root: str, layer: str, stored: DataFrame, stamp: str) -> DataFrame:
    """``stored``, the rows as first appended, with revised hours in place of what they replace.

    The log's latest entry of every hour is read to the driver: a few bytes for each hour that was ever revised,
    however many rows it has.
    """
    log = read_log(spark, root).where(F.col("layer") == layer)
    newest = log.groupBy(*HOUR).agg(F.max_by(F.struct("revision", "replaced_until"), "number").alias("entry"))
    entries = newest.select(*HOUR, "entry.*").collect()
    if not entries:
        return stored
    closed = [f"{e.ingestion_date}/{e.ingestion_hour}" for e in entries if e.replaced_until is None]
    if closed:
        stored = stored.where(~hour_key(*HOUR).isin(closed))
    growing = [(*e[:2], e.replaced_until) for e in entries if e.replaced_until is not None]
    if growing:
        until = spark.createDataFrame(growing, "ingestion_date date, ingestion_hour string, replaced_until timestamp")
        later = F.col("replaced_until").isNull() | (F.col(stamp) > F.col("replaced_until"))
        stored = stored.join(F.broadcast(until), list(HOUR), "left").where(later).select(*stored.columns)
    types = {"revision": StringType(), HOUR[0]: DateType(), HOUR[1]: StringType(), "piece": LongType()}
    partitions = [StructField(name, kind) for name, kind in types.items()]
    data = [field for field in stored.schema.fields if field.name not in (*HOUR, *FILE_COLUMNS)]
    try:
        revised = list_by_core(spark).read.schema(StructType(data + partitions)).parquet(rows_path(root, layer))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return stored
    if FILE_COLUMNS[0] in stored.columns:
        revised = with_files(revised)
    folders = [f"{e.revision}/{e.ingestion_date}/{e.ingestion_hour}" for e in entries]
    return stored.unionByName(revised.where(hour_key("revision", *HOUR).isin(folders)).select(*stored.columns))
