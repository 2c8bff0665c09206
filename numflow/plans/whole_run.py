"""The whole run from the topic to the spelled layer, over catalog tables, and what it leaves to report.

Every part can be stopped and started again. Ingestion resumes from its checkpoint. Spelling takes the hours that
have raw rows and no silver rows: the silver table itself says what is done, so there is no second list that could
disagree with it. Each hour is one append; an hour that a crash cut short is found by ``silver_coverage`` and
mended by ``repair_silver``.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.operators.repair import silver_coverage
from numflow.plans.transform import run_time_or_now, transform_hour
from numflow.session import fresh_dir, stream_path
from numflow.sources.messages import read_messages
from numflow.sources.tables import Lakehouse, create_tables, recover_partitions
from numflow.streaming.ingest import start_ingest


def run_all(
    spark: SparkSession, lake: Lakehouse, messages: DataFrame, checkpoint: str, prefix: str = ""
) -> dict[str, str]:
    """Create missing tables, ingest what the topic holds, spell the new hours; returns the tables' names."""
    names = create_tables(spark, lake, prefix)
    start_ingest(spark, messages, lake, checkpoint, available_now=True, tables=names).awaitTermination()
    spell_new_hours(spark, lake)
    recover_partitions(spark, names["silver"])
    spark.catalog.refreshTable(names["silver"])
    return names


def spell_new_hours(spark: SparkSession, lake: Lakehouse, run_time: str | datetime | None = None) -> int:
    """Spell every hour that no run has spelled yet, oldest first; returns how many there were.

    The hours are read to the driver, as each is a job of its own: their number grows with time, not with data.
    """
    stamp, raw = run_time_or_now(run_time), lake.raw(spark)
    missed = silver_coverage(raw, lake.silver(spark)).where("state = 'missed'")
    hours = missed.select("ingestion_date", "ingestion_hour").orderBy("ingestion_date", "ingestion_hour").collect()
    for hour in hours:
        transform_hour(raw, lake.silver_path, hour.ingestion_date, hour.ingestion_hour, stamp)
    return len(hours)


def number_report(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Per number, how often it arrived and was spelled, and its stored spelling, from the tables by name."""
    raw = spark.table(names["raw"]).groupBy("number").agg(F.count("*").alias("raw_rows"))
    silver = spark.table(names["silver"]).groupBy("number").agg(
        F.count("*").alias("silver_rows"), F.max("number_to_french").alias("number_to_french")
    )
    both = raw.unionByName(silver, allowMissingColumns=True).groupBy("number")
    rows = [F.coalesce(F.sum(side), F.lit(0)).cast("long").alias(side) for side in ("raw_rows", "silver_rows")]
    return both.agg(F.max("number_to_french").alias("number_to_french"), *rows)


def elt_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run everything over the recorded topic into new tables, and report from them."""
    root = fresh_dir(spark, "whole-run")
    messages = read_messages(spark, path=stream_path(tables_dir, "messages"))
    names = run_all(spark, Lakehouse(f"{root}/lake"), messages, f"{root}/checkpoint", f"run_{uuid.uuid4().hex[:12]}_")
    return number_report(spark, names)
