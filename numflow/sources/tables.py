"""Table layouts of the lakehouse and how to read and register them.

Three append-only layers live under one root folder:

* ``raw/numbers``: accepted numbers, ``(number INT, ingestion_ts TIMESTAMP)`` in files, partitioned by
  ``ingestion_date / ingestion_hour / stream_id / batch_id``;
* ``raw/invalid_numbers``: rejected payloads, ``(invalid_number STRING, ingestion_ts TIMESTAMP)``,
  same layout;
* both raw layers also store each row's topic position (``source_partition``, ``source_offset``), so an
  ingested record can be traced back to the delivery it came from;
* ``silver/numbers_with_french_translation``: ``(number INT, number_to_french STRING,
  transformation_ts TIMESTAMP)`` plus the source ``ingestion_date`` and ``ingestion_hour`` of each row,
  partitioned by ``transformation_date``. (Only a date is partitioned on: a string partition column
  makes the file writer re-sort rows and lose their order by number.)

plus ``raw/ingest_batch_metrics`` with one row per micro-batch. The ``stream_id``/``batch_id`` folders make
every micro-batch's output replaceable on its own, which is what makes a replayed batch exactly-once.
Schemas are always declared, never inferred: the hour partition stays the text ``'07'``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from numflow.session import list_by_core
from numflow.sources import revisions

RAW_SCHEMA = StructType(
    [
        StructField("number", IntegerType()),
        StructField("ingestion_ts", TimestampType()),
        StructField("ingestion_hour", StringType()),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("invalid_number", StringType()),
        StructField("ingestion_ts", TimestampType()),
        StructField("ingestion_hour", StringType()),
    ]
)
# Topic position of each ingested row, stored beside the raw and quarantine columns.
LINEAGE_FIELDS = [StructField("source_partition", IntegerType()), StructField("source_offset", LongType())]
RAW_FILE_SCHEMA = StructType(RAW_SCHEMA.fields + LINEAGE_FIELDS)
QUARANTINE_FILE_SCHEMA = StructType(QUARANTINE_SCHEMA.fields + LINEAGE_FIELDS)
SILVER_SCHEMA = StructType(
    [
        StructField("number", IntegerType()),
        StructField("number_to_french", StringType()),
        StructField("transformation_ts", TimestampType()),
    ]
)
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
BATCH_METRICS_SCHEMA = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("valid", LongType()),
        StructField("invalid", LongType()),
        StructField("total", LongType()),
        StructField("stream_id", StringType()),
        StructField("batch_id", LongType()),
    ]
)

SILVER_FILE_SCHEMA = StructType(
    SILVER_SCHEMA.fields
    + [StructField("ingestion_date", DateType()), StructField("ingestion_hour", StringType())]
)

RAW_PARTITIONS = ("ingestion_date", "ingestion_hour", "stream_id", "batch_id")
SILVER_PARTITIONS = ("transformation_date",)
# Silver rows spelled by a stream lie in a folder of their own, where each micro-batch can be replaced.
LIVE_SILVER_PARTITIONS = ("transformation_date", "stream_id", "batch_id")

_PARTITION_TYPES = {
    "ingestion_date": DateType(),
    "ingestion_hour": StringType(),
    "stream_id": StringType(),
    "batch_id": LongType(),
    "transformation_date": DateType(),
}


def stored_schema(columns: StructType, partitions: tuple[str, ...]) -> StructType:
    """Data columns (minus any that are partitions) followed by the typed partition columns."""
    data = [f for f in columns.fields if f.name not in partitions]
    return StructType(data + [StructField(p, _PARTITION_TYPES[p]) for p in partitions])


def read_layout(
    spark: SparkSession,
    path: str,
    columns: StructType,
    partitions: tuple[str, ...],
    must_exist: bool = False,
    files: bool = False,
) -> DataFrame:
    """Read a partitioned folder with its declared schema; an absent folder reads as empty or fails.

    With ``files``, further columns tell in which file each row lies.
    """
    schema = stored_schema(columns, partitions)
    try:
        rows = list_by_core(spark).read.schema(schema).parquet(path)
        return revisions.with_files(rows) if files else rows
    except AnalysisException as err:
        absent = "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)
        if absent and not must_exist:
            return spark.createDataFrame([], StructType(schema.fields + revisions.FILE_FIELDS if files else schema.fields))
        raise


@dataclass(frozen=True)
class Lakehouse:
    """Locations of the layers under one root on shared storage."""

    root: str

    @property
    def raw_path(self) -> str:
        return f"{self.root}/raw/numbers"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/raw/invalid_numbers"

    @property
    def metrics_path(self) -> str:
        return f"{self.root}/raw/ingest_batch_metrics"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver/numbers_with_french_translation"

    @property
    def live_silver_path(self) -> str:
        return f"{self.root}/silver/live_numbers_with_french_translation"

    def raw(self, spark: SparkSession, must_exist: bool = False, files: bool = False) -> DataFrame:
        """Raw layer with its partition columns; ``.select(*RAW_SCHEMA.names)`` gives the table view.

        Before the first ingest it reads as empty, or fails with ``must_exist``. Revised hours of a layer are
        read from their latest revision (see ``numflow.sources.revisions``). With ``files``, columns tell in
        which file each row lies.
        """
        stored = read_layout(spark, self.raw_path, RAW_FILE_SCHEMA, RAW_PARTITIONS, must_exist, files)
        return revisions.current(spark, self.root, "raw", stored, "ingestion_ts")

    def quarantine(self, spark: SparkSession, files: bool = False) -> DataFrame:
        stored = read_layout(spark, self.quarantine_path, QUARANTINE_FILE_SCHEMA, RAW_PARTITIONS, files=files)
        return revisions.current(spark, self.root, "quarantine", stored, "ingestion_ts")

    def silver(self, spark: SparkSession) -> DataFrame:
        """Silver layer: what the hourly job appended and what a stream spelled, with revised hours in place."""
        stored = read_layout(spark, self.silver_path, SILVER_FILE_SCHEMA, SILVER_PARTITIONS)
        try:
            live = read_layout(spark, self.live_silver_path, SILVER_FILE_SCHEMA, LIVE_SILVER_PARTITIONS, must_exist=True)
            stored = stored.unionByName(live.select(*stored.columns))
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
        return revisions.current(spark, self.root, "silver", stored, "transformation_ts")

    def batch_metrics(self, spark: SparkSession) -> DataFrame:
        schema = StructType(BATCH_METRICS_SCHEMA.fields)
        try:
            return list_by_core(spark).read.schema(schema).parquet(self.metrics_path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return spark.createDataFrame([], schema)
            raise


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    columns: StructType,
    partitions: tuple[str, ...],
) -> DataFrame:
    """Attach existing partitioned Parquet files to the catalog under ``name`` and discover partitions.

    Only metadata is written; the data files are left as they are. Filters on partition columns of the
    registered table prune folders.
    """
    schema = stored_schema(columns, partitions)
    database = name.split(".")[0] if "." in name else None
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
        f"PARTITIONED BY ({', '.join(partitions)}) LOCATION '{location}'"
    )
    recover_partitions(spark, name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Add every partition folder of a table to the catalog.

    Nothing to do if the session leaves partitions out of the catalog (reads list the folders then) or if
    the folder has not been written yet; any other failure is raised.
    """
    if spark.conf.get("spark.sql.hive.manageFilesourcePartitions", "true") == "false":
        return
    try:
        spark.catalog.recoverPartitions(name)
    except Exception as err:
        if "FileNotFoundException" not in str(err):
            raise


def add_partitions(spark: SparkSession, name: str, partitions: DataFrame) -> None:
    """Add the partitions listed in ``partitions`` (one row each, few rows) to a registered table.

    Readers by name see new folders without a listing of the whole table. Known partitions stay as they are.
    """
    columns = partitions.columns
    specs = [
        "PARTITION (" + ", ".join(f"`{c}` = '{row[c]}'" for c in columns) + ")"
        for row in partitions.distinct().collect()
    ]
    if specs and spark.conf.get("spark.sql.hive.manageFilesourcePartitions", "true") != "false":
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs)}")
    spark.catalog.refreshTable(name)


def table_names(prefix: str = "") -> dict[str, str]:
    """Catalog names of the three layer tables."""
    return {
        "raw": f"{prefix}raw.numbers",
        "quarantine": f"{prefix}raw.invalid_numbers",
        "silver": f"{prefix}silver.numbers_with_french_translation",
    }


def create_tables(spark: SparkSession, lake: Lakehouse, prefix: str = "") -> dict[str, str]:
    """Create the ``raw`` and ``silver`` schemas and the three layer tables when missing.

    Existing tables and their data are left alone. Returns the qualified table names.
    """
    names = table_names(prefix)
    for schema_name in {n.split(".")[0] for n in names.values()}:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema_name}`")
    register_table(spark, names["raw"], lake.raw_path, RAW_FILE_SCHEMA, RAW_PARTITIONS)
    register_table(spark, names["quarantine"], lake.quarantine_path, QUARANTINE_FILE_SCHEMA, RAW_PARTITIONS)
    register_table(spark, names["silver"], lake.silver_path, SILVER_FILE_SCHEMA, SILVER_PARTITIONS)
    return names


def drop_tables(spark: SparkSession, prefix: str = "") -> None:
    """Drop the raw-layer tables from the catalog (data files of external tables stay)."""
    for name in (f"{prefix}raw.numbers", f"{prefix}raw.invalid_numbers"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def scan_table(spark: SparkSession, name: str, columns: StructType = RAW_SCHEMA) -> DataFrame:
    """Read a registered table by name, projected to its declared columns."""
    return spark.table(name).select(*columns.names)


def append_to_table(rows: DataFrame, name: str) -> None:
    """Append rows to a registered table, matching columns by name (missing ones are NULL)."""
    target = rows.sparkSession.table(name).schema
    have = set(rows.columns)
    aligned = rows.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    aligned.write.insertInto(name)


def add_columns(spark: SparkSession, name: str, columns: dict[str, str]) -> DataFrame:
    """Add nullable columns to a registered table. Existing files are not rewritten; older rows read NULL."""
    spec = ", ".join(f"`{c}` {t}" for c, t in columns.items())
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({spec})")
    spark.catalog.refreshTable(name)
    return spark.table(name)
