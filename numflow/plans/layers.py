"""Jobs over the raw and quarantine layers as stored in ``<tables_dir>/raw_numbers.parquet`` and
``<tables_dir>/invalid_numbers.parquet``: slicing, spelling, layer reports and storage operations.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a DataFrame. The defaults of
the date, hour and clock parameters describe one example run (the hour 2024-11-25 12:00 UTC, spelled
on the morning of the next day); pass your own for other runs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.functions.clock import utc_date, utc_hour_label
from numflow.operators import layers as ops
from numflow.operators import repair
from numflow.operators.ingest import RAW_COLUMNS
from numflow.plans import transform
from numflow.session import fresh_dir, read_table, table_path
from numflow.sources import tables
from numflow.sources.writers import sized_parquet_write, write_layer_batch

RAW = "raw_numbers"
QUARANTINE = "invalid_numbers"

# Example run: ingestion hour 2024-11-25 '12', spelled at 2024-11-26 08:00 UTC.
EXAMPLE_DAY = "2024-11-25"
EXAMPLE_HOUR = "12"
EXAMPLE_RUN_TIME = datetime.fromisoformat("2024-11-26T08:00:00+00:00")
# Example bound for reading the raw layer as it stood in the past.
EXAMPLE_AS_OF = datetime.fromisoformat("2024-11-26T00:00:00+00:00")


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored raw layer."""
    return read_table(spark, tables_dir, RAW)


def quarantine_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored quarantine layer."""
    return read_table(spark, tables_dir, QUARANTINE)


def hour_slice(
    spark: SparkSession, tables_dir: str, day: str = EXAMPLE_DAY, hour: str | int = EXAMPLE_HOUR
) -> DataFrame:
    """Raw rows of one UTC ingestion date and stored hour label."""
    return ops.hour_slice(raw_table(spark, tables_dir), day, hour).select(*RAW_COLUMNS)


def project_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver input: raw rows narrowed to ``number``."""
    return raw_table(spark, tables_dir).select("number")


def hour_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-digit UTC hour of each ingestion time (the stored label is not consulted)."""
    return raw_table(spark, tables_dir).select(
        "ingestion_ts", utc_hour_label("ingestion_ts").alias("hour_label")
    )


def day_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC calendar day of each ingestion time."""
    return raw_table(spark, tables_dir).select(
        "ingestion_ts", utc_date("ingestion_ts").alias("ingestion_date")
    )


def stamp_transformation(
    spark: SparkSession, tables_dir: str, run_time: str | datetime = EXAMPLE_RUN_TIME
) -> DataFrame:
    """Raw numbers stamped with one transformation time and its UTC day."""
    rows = raw_table(spark, tables_dir).select("number")
    return ops.stamp_transformation(rows, run_time)


def spell_french(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw number with its French spelling (NULL outside 0-9999)."""
    return ops.with_spelling(raw_table(spark, tables_dir).select("number"))


def spelled_number_counts(
    spark: SparkSession, tables_dir: str, day: str = EXAMPLE_DAY, hour: str | int = EXAMPLE_HOUR
) -> DataFrame:
    """Which numbers arrived in one ingestion hour, their spelling and how often each came."""
    return ops.spelled_number_counts(ops.hour_slice(raw_table(spark, tables_dir), day, hour))


def unspellable_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion day and hour: rows, and rows without a spelling by reason."""
    return ops.unspellable_numbers(raw_table(spark, tables_dir))


def hourly_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion day and hour: raw rows, quarantine rows and the rejected share."""
    return ops.hourly_layer_counts(raw_table(spark, tables_dir), quarantine_table(spark, tables_dir))


def silver_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion day and hour, raw rows against the silver rows spelled from them: missed and repeated hours."""
    return repair.silver_coverage(raw_table(spark, tables_dir), read_table(spark, tables_dir, "silver_numbers"))


def top_rejected_payloads(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per ingestion day, the ``k`` most frequent rejected payloads."""
    return ops.top_rejected_payloads(quarantine_table(spark, tables_dir), k)


def number_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion day, how often each number arrived."""
    return ops.number_frequency(raw_table(spark, tables_dir))


def approx_distinct_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct numbers per ingestion day and hour."""
    return ops.approx_distinct_numbers(raw_table(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw rows in a repeatable order."""
    return ops.preview_rows(raw_table(spark, tables_dir), n)


def read_as_of(
    spark: SparkSession, tables_dir: str, bound: str | datetime = EXAMPLE_AS_OF
) -> DataFrame:
    """The append-only raw layer as it stood at ``bound``."""
    return ops.as_of(raw_table(spark, tables_dir), bound).select(*RAW_COLUMNS)


def transform_hour(
    spark: SparkSession,
    tables_dir: str,
    day: str = EXAMPLE_DAY,
    hour: str | int = EXAMPLE_HOUR,
    run_time: str | datetime | None = EXAMPLE_RUN_TIME,
) -> DataFrame:
    """Run the hourly spelling job into a new silver folder and return what it appended."""
    lake = tables.Lakehouse(fresh_dir(spark, "transform-hour"))
    transform.transform_hour(raw_table(spark, tables_dir), lake.silver_path, day, hour, run_time)
    return lake.silver(spark).select(*tables.SILVER_SCHEMA.names)


def transform_backfill(
    spark: SparkSession,
    tables_dir: str,
    run_time: str | datetime | None = EXAMPLE_RUN_TIME,
    per_hour: bool = True,
) -> DataFrame:
    """Spell every hour of the raw layer into a new silver folder; rows carry their source hour.

    Each hour is an append of its own, so that a failure costs one hour; without ``per_hour`` one write covers all.
    """
    lake = tables.Lakehouse(fresh_dir(spark, "transform-backfill"))
    transform.backfill(raw_table(spark, tables_dir), lake.silver_path, run_time, per_hour)
    return lake.silver(spark).select(
        "ingestion_date", "ingestion_hour", "number", "number_to_french", "transformation_ts"
    )


def clustered_write(
    spark: SparkSession, tables_dir: str, run_time: str | datetime = EXAMPLE_RUN_TIME
) -> DataFrame:
    """Spell the raw layer into silver and show every file's rows in stored order."""
    lake = tables.Lakehouse(fresh_dir(spark, "clustered-write"))
    transform.backfill(raw_table(spark, tables_dir), lake.silver_path, run_time)
    stored = lake.silver(spark).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.row_index").alias("file_row"),
        "number",
        "number_to_french",
    )
    return stored


def scan_table(spark: SparkSession, tables_dir: str, name: str = "raw_numbers") -> DataFrame:
    """Expose the stored raw layer under a name with its declared schema, then read it by name."""
    spark.read.schema(tables.RAW_SCHEMA).parquet(table_path(tables_dir, RAW)).createOrReplaceTempView(name)
    return tables.scan_table(spark, name)


def partition_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the raw rows out in day and hour folders and report each folder's row count."""
    lake = tables.Lakehouse(fresh_dir(spark, "partition-layout"))
    write_layer_batch(raw_table(spark, tables_dir), lake.raw_path, RAW_COLUMNS, "layout", 0)
    return ops.partition_row_counts(lake.raw(spark))


def sized_write(
    spark: SparkSession,
    tables_dir: str,
    target_bytes: int = 128 * 1024 * 1024,
    codec: str = "snappy",
) -> DataFrame:
    """Rewrite the message topic as Parquet files near ``target_bytes`` and read the copy back."""
    out = f"{fresh_dir(spark, 'sized-write')}/messages"
    source = read_table(spark, tables_dir, "messages")
    sized_parquet_write(source, out, target_bytes=target_bytes, codec=codec)
    return spark.read.schema(tables.MESSAGE_SCHEMA).parquet(out)


# Per UTC ingestion day: rows accepted, rows rejected, and accepted rows that have a spelling in silver.
LAYER_OVERVIEW_SQL = """
SELECT day,
       sum(is_raw) AS raw_rows,
       sum(is_rejected) AS quarantine_rows,
       sum(is_spelled) AS spelled_rows
FROM (
  SELECT date_from_unix_date(CAST(floor(unix_seconds(ingestion_ts) / 86400) AS INT)) AS day,
         1 AS is_raw, 0 AS is_rejected, 0 AS is_spelled
  FROM raw_numbers
  UNION ALL
  SELECT date_from_unix_date(CAST(floor(unix_seconds(ingestion_ts) / 86400) AS INT)), 0, 1, 0
  FROM invalid_numbers
  UNION ALL
  SELECT ingestion_date, 0, 0, 1
  FROM numbers_with_french_translation
  WHERE number_to_french IS NOT NULL
)
GROUP BY day
ORDER BY day
"""


def sql_over_layers(spark: SparkSession, tables_dir: str, query: str = LAYER_OVERVIEW_SQL) -> DataFrame:
    """Run ad-hoc SQL over the three layers, exposed as ``raw_numbers``, ``invalid_numbers`` and
    ``numbers_with_french_translation`` (silver is spelled from the raw layer by Spark and keeps its
    source ``ingestion_date`` and ``ingestion_hour``)."""
    raw = raw_table(spark, tables_dir)
    raw.createOrReplaceTempView("raw_numbers")
    quarantine_table(spark, tables_dir).createOrReplaceTempView("invalid_numbers")
    silver = transform.spelled(raw, EXAMPLE_RUN_TIME)
    silver.createOrReplaceTempView("numbers_with_french_translation")
    return spark.sql(query)


def sql_over_lake(spark: SparkSession, lake: tables.Lakehouse, query: str = LAYER_OVERVIEW_SQL) -> DataFrame:
    """Run ad-hoc SQL over the stored layers of ``lake``, under the same three names.

    Silver is what the spelling job wrote: an hour that was spelled twice is there twice.
    """
    lake.raw(spark).createOrReplaceTempView("raw_numbers")
    lake.quarantine(spark).createOrReplaceTempView("invalid_numbers")
    lake.silver(spark).createOrReplaceTempView("numbers_with_french_translation")
    return spark.sql(query)
