"""Layers that hold many ingest batches: few files and few listing tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from numflow.operators.ingest import RAW_COLUMNS
from numflow.session import LISTING_TASKS, fresh_dir
from numflow.sources.tables import Lakehouse
from numflow.sources.writers import write_layer_batch


def many_batches(spark, batches: int, copies: int):
    """Every batch has a row in each of ``copies`` input partitions."""
    stamp = F.timestamp_seconds(F.lit(1_732_500_000) + F.col("id") % batches)
    rows = spark.range(0, batches * copies, 1, copies).select(F.col("id").cast("int").alias("number"), stamp.alias("ingestion_ts"))
    return rows.withColumn("ingestion_hour", F.lit("02"))


def test_a_batch_is_one_file_wherever_its_rows_come_from(spark):
    lake = Lakehouse(fresh_dir(spark, "test-many-batches"))
    write_layer_batch(many_batches(spark, 5, 6), lake.raw_path, RAW_COLUMNS, "test", F.unix_micros("ingestion_ts"))
    stored = lake.raw(spark, files=True)
    assert stored.count() == 30
    assert stored.select("file_name").distinct().count() == 5


def test_listing_many_batches_takes_no_task_for_each(spark):
    lake, batches = Lakehouse(fresh_dir(spark, "test-listing")), 40
    write_layer_batch(many_batches(spark, batches, 1), lake.raw_path, RAW_COLUMNS, "test", F.unix_micros("ingestion_ts"))
    context = spark.sparkContext
    context.setJobGroup("test-listing", "list the raw layer")
    try:
        rows = lake.raw(spark)
        tracker = context.statusTracker()
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("test-listing")]
        tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert tasks and max(tasks) <= max(context.defaultParallelism, int(spark.conf.get(LISTING_TASKS)))
    assert max(tasks) < batches
    assert rows.count() == batches
