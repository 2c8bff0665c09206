"""Intermediate results as tables in the cluster's shared folder, so that a lost executor costs no lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from numflow.session import batch_by_size, fresh_dir, read_table


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read back.

    Joins between such tables also see their true sizes: the optimizer broadcasts the small ones and
    splits skewed partitions of the large ones.
    """
    path = fresh_dir(batch_by_size(df.sparkSession), label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return read_table(batch_by_size(spark), tables_dir, "documents")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which the cluster sizes to its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
