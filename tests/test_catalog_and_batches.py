"""Catalog tables over the layers, empty micro-batches, the processing-time trigger, approximate counts."""

from __future__ import annotations

import uuid

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from numflow.operators import ingest as ops
from numflow.plans import layers
from numflow.plans.transform import transform_hour
from numflow.session import fresh_dir, read_table
from numflow.sources.messages import read_messages
from numflow.sources.tables import (
    RAW_SCHEMA,
    Lakehouse,
    add_columns,
    append_to_table,
    create_tables,
    drop_tables,
    recover_partitions,
    scan_table,
)
from numflow.sources.writers import write_layer_batch
from numflow.streaming.ingest import BatchRouter, stamped_stream, start_ingest


def test_layer_tables_in_the_catalog(spark, tables_small):
    lake = Lakehouse(fresh_dir(spark, "test-catalog"))
    raw = read_table(spark, tables_small, "raw_numbers")
    write_layer_batch(raw, lake.raw_path, RAW_SCHEMA.names, "s", F.unix_micros("ingestion_ts"))
    prefix = f"t{uuid.uuid4().hex[:8]}_"
    names = create_tables(spark, lake, prefix)
    assert scan_table(spark, names["raw"]).count() == raw.count()
    hours = spark.sql(
        f"SELECT ingestion_hour, count(*) AS n FROM {names['raw']} GROUP BY ingestion_hour"
    ).collect()
    assert sum(r.n for r in hours) == raw.count()
    assert all(len(r.ingestion_hour) == 2 for r in hours)
    one_hour = spark.table(names["raw"]).where(
        (F.col("ingestion_date") == F.lit("2024-11-25").cast("date")) & (F.col("ingestion_hour") == "14")
    )
    plan = one_hour._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ingestion_hour" in plan and "ingestion_date" in plan
    # Creating again leaves the data alone.
    create_tables(spark, lake, prefix)
    assert scan_table(spark, names["raw"]).count() == raw.count()
    drop_tables(spark, prefix)
    assert not spark.catalog.tableExists(names["raw"])
    assert spark.catalog.tableExists(names["silver"])
    assert lake.raw(spark).count() == raw.count()


def test_tables_follow_the_ingest_stream(spark, tables_small):
    root = fresh_dir(spark, "test-follow")
    read_table(spark, tables_small, "messages").repartition(2).write.parquet(f"{root}/topic")
    lake = Lakehouse(f"{root}/lake")
    names = create_tables(spark, lake, f"t{uuid.uuid4().hex[:8]}_")
    assert spark.table(names["raw"]).count() == 0
    stream = read_messages(spark, path=f"{root}/topic", max_per_trigger=1)
    start_ingest(spark, stream, lake, f"{root}/ckpt", available_now=True, tables=names).awaitTermination()
    stored = lake.raw(spark)
    assert stored.count() > 0 and stored.select("batch_id").distinct().count() == 2
    assert spark.table(names["raw"]).select(stored.columns).exceptAll(stored).isEmpty()
    assert spark.table(names["raw"]).count() == stored.count()
    assert spark.table(names["quarantine"]).count() == lake.quarantine(spark).count() > 0


def test_failed_partition_recovery_is_reported(spark):
    with pytest.raises(AnalysisException):
        recover_partitions(spark, "no_such_table")


def test_sql_over_stored_layers_shows_an_hour_spelled_twice(spark, tables_small):
    lake = Lakehouse(fresh_dir(spark, "test-sql"))
    raw = read_table(spark, tables_small, "raw_numbers")
    write_layer_batch(raw, lake.raw_path, RAW_SCHEMA.names, "s", 0)
    for run_time in ("2024-11-26 08:00:00", "2024-11-27 08:00:00"):
        transform_hour(lake.raw(spark), lake.silver_path, "2024-11-25", "14", run_time)
    hour = "ingestion_date = DATE '2024-11-25' AND ingestion_hour = '14'"
    count = "SELECT count(*) AS n FROM {} WHERE " + hour
    once = layers.sql_over_lake(spark, lake, count.format("raw_numbers")).first().n
    assert once > 0
    assert layers.sql_over_lake(spark, lake, count.format("numbers_with_french_translation")).first().n == 2 * once
    assert sum(r.raw_rows for r in layers.sql_over_lake(spark, lake).collect()) == raw.count()


def test_added_column_reads_null_for_older_rows(spark, tables_small):
    lake = Lakehouse(fresh_dir(spark, "test-evolve"))
    raw = read_table(spark, tables_small, "raw_numbers")
    write_layer_batch(raw, lake.raw_path, RAW_SCHEMA.names, "s", 0)
    prefix = f"t{uuid.uuid4().hex[:8]}_"
    names = create_tables(spark, lake, prefix)
    add_columns(spark, names["raw"], {"producer_key": "string"})
    later = raw.limit(5).select(
        "number", "ingestion_ts", "ingestion_hour",
        F.lit("src-000").alias("producer_key"),
        F.lit("later").alias("stream_id"),
        F.lit(1).cast("long").alias("batch_id"),
    ).withColumn("ingestion_date", F.to_date("ingestion_ts"))
    append_to_table(later, names["raw"])
    spark.catalog.refreshTable(names["raw"])
    table = spark.table(names["raw"])
    assert table.where(F.col("producer_key").isNull()).count() == raw.count()
    assert table.where(F.col("producer_key") == "src-000").count() == 5


def test_empty_batch_reports_zero_counts(spark, tables_small):
    lake = Lakehouse(fresh_dir(spark, "test-empty"))
    empty = stamped_stream(read_table(spark, tables_small, "messages")).limit(0)
    BatchRouter(lake, "s")(empty, 7)
    rows = lake.batch_metrics(spark).collect()
    assert [(r.batch_id, r.valid, r.invalid, r.total) for r in rows] == [(7, 0, 0, 0)]
    assert lake.raw(spark).count() == 0


def test_processing_time_trigger(spark, tables_small):
    root = fresh_dir(spark, "test-trigger")
    read_table(spark, tables_small, "messages").write.parquet(f"{root}/topic")
    lake = Lakehouse(f"{root}/lake")
    stream = read_messages(spark, path=f"{root}/topic")
    query = start_ingest(spark, stream, lake, f"{root}/ckpt", trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    typed = ops.typed(read_table(spark, tables_small, "messages"))
    assert lake.raw(spark).count() == ops.valid_rows(typed).count()


def test_approx_distinct_numbers_within_bounds(spark, tables_medium):
    got = {
        (str(r.ingestion_date), r.ingestion_hour): r.distinct_numbers
        for r in layers.approx_distinct_numbers(spark, tables_medium).collect()
    }
    exact = duckdb.connect().execute(
        f"""SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(ingestion_ts) / 86400000000) AS INTEGER) AS VARCHAR),
                   ingestion_hour, count(DISTINCT number)
            FROM read_parquet('{tables_medium}/raw_numbers.parquet') GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(exact)
    for day, hour, truth in exact:
        estimate = got[(day, hour)]
        assert abs(estimate - truth) <= (5 if truth < 100 else 0.05 * truth)


def test_preview_is_repeatable(spark, tables_small):
    first = layers.preview_rows(spark, tables_small).collect()
    again = layers.preview_rows(spark, tables_small).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again]
    assert [r.rank for r in first] == list(range(1, 21))
