"""Ingest stream exactly-once behaviour, live counters, replay-safe writers and write layouts."""

from __future__ import annotations

import glob
import os
import threading
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from numflow.operators import ingest as ops
from numflow.operators import intervals
from numflow.plans import layers, transform
from numflow.session import fresh_dir, read_table
from numflow.sources.messages import read_messages
from numflow.sources.tables import QUARANTINE_SCHEMA, RAW_SCHEMA, Lakehouse
from numflow.sources.writers import sized_parquet_write, write_layer_batch
from numflow.streaming.counters import current_totals, start_stream_counters
from numflow.streaming.ingest import BatchRouter, ingest_available
from tests.conftest import as_multiset


class CrashBeforeQuarantine(BatchRouter):
    def write_quarantine(self, rows, batch_id):
        raise RuntimeError("simulated crash between the two layer writes")


def _record(spark, tables_dir, topic_dir, condition):
    messages = read_table(spark, tables_dir, "messages")
    messages.where(condition).repartition(2, "partition").write.mode("append").parquet(topic_dir)


def test_ingest_survives_crash_and_restart(spark, tables_small):
    root = fresh_dir(spark, "test-ingest")
    topic, ckpt, lake = f"{root}/topic", f"{root}/ckpt", Lakehouse(f"{root}/lake")

    def stream():
        return read_messages(spark, path=topic, max_per_trigger=1)

    _record(spark, tables_small, topic, F.col("partition") < 6)
    ingest_available(spark, stream(), lake, ckpt)
    _record(spark, tables_small, topic, F.col("partition") >= 6)
    try:
        ingest_available(spark, stream(), lake, ckpt, router_class=CrashBeforeQuarantine)
        raise AssertionError("the simulated crash did not stop the stream")
    except Exception as err:
        assert "simulated crash" in str(err)
    ingest_available(spark, stream(), lake, ckpt)

    typed = ops.typed(read_table(spark, tables_small, "messages"))
    raw = lake.raw(spark)
    quarantine = lake.quarantine(spark)
    want_numbers = as_multiset(ops.valid_rows(typed).select("number").collect())
    assert as_multiset(raw.select("number").collect()) == want_numbers
    want_rejects = as_multiset(ops.invalid_rows(typed).select("value").collect())
    assert as_multiset(quarantine.select("invalid_number").collect()) == want_rejects
    metrics = lake.batch_metrics(spark).collect()
    assert sum(r.valid for r in metrics) == raw.count()
    assert sum(r.invalid for r in metrics) == quarantine.count()
    assert len({r.batch_id for r in metrics}) == len(metrics) >= 3
    hours = raw.select(
        (F.col("ingestion_hour") == F.lpad(F.hour(F.col("ingestion_ts")).cast("string"), 2, "0")).alias("ok")
    ).distinct().collect()
    assert [r.ok for r in hours] == [True]


def test_latest_skips_existing_records(spark, tables_small):
    root = fresh_dir(spark, "test-latest")
    _record(spark, tables_small, f"{root}/topic", F.lit(True))
    stream = read_messages(spark, path=f"{root}/topic", starting_offsets="latest")
    q = (
        stream.writeStream.format("memory").queryName("latest_check")
        .option("checkpointLocation", f"{root}/ckpt").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    assert spark.table("latest_check").count() == 0


def test_stream_counters_equal_batch_counters(spark, tables_medium):
    root = fresh_dir(spark, "test-counters")
    events = (
        spark.readStream.schema(read_table(spark, tables_medium, "metric_events").schema)
        .option("pathGlobFilter", "metric_events.parquet")
        .parquet(tables_medium)
    )
    start_stream_counters(events, f"{root}/log", f"{root}/ckpt", available_now=True).awaitTermination()
    streamed = current_totals(spark, f"{root}/log")
    batch = intervals.interval_counters(read_table(spark, tables_medium, "metric_events"), 3600)
    assert as_multiset(streamed.collect()) == as_multiset(batch.collect())


def test_replayed_batch_is_not_doubled(spark, tables_small):
    lake = Lakehouse(fresh_dir(spark, "test-replay"))
    raw = read_table(spark, tables_small, "raw_numbers")
    batch = F.unix_micros("ingestion_ts")
    write_layer_batch(raw, lake.raw_path, RAW_SCHEMA.names, "s", batch)
    first = raw.agg(F.min("ingestion_ts")).first()[0]
    write_layer_batch(raw.where(F.col("ingestion_ts") == first), lake.raw_path, RAW_SCHEMA.names, "s", batch)
    back = lake.raw(spark).select(*RAW_SCHEMA.names)
    assert as_multiset(back.collect()) == as_multiset(raw.collect())
    assert dict(back.dtypes)["ingestion_hour"] == "string"


def test_quarantine_text_kept_byte_for_byte(spark):
    lake = Lakehouse(fresh_dir(spark, "test-quarantine"))
    # Made-up rejected payloads: NULL, empty, white space, non-ASCII digits and a long value.
    payloads = [None, "", "   ", "٣", "x" * 5000, "1e3"]
    rows = spark.createDataFrame(
        [(p, None) for p in payloads], "invalid_number string, ingestion_ts timestamp"
    ).withColumn("ingestion_ts", F.lit("2024-11-25 12:00:00").cast("timestamp")).withColumn(
        "ingestion_hour", F.lit("12")
    )
    write_layer_batch(rows, lake.quarantine_path, QUARANTINE_SCHEMA.names, "s", 0)
    back = sorted((r.invalid_number is None, r.invalid_number or "") for r in lake.quarantine(spark).collect())
    assert back == sorted((p is None, p or "") for p in payloads)


def test_same_hour_twice_appends_twice(spark, tables_small):
    lake = Lakehouse(fresh_dir(spark, "test-silver"))
    raw = read_table(spark, tables_small, "raw_numbers")
    for _ in range(2):
        transform.transform_hour(raw, lake.silver_path, "2024-11-25", "14", "2024-11-26 08:00:00")
    one = layers.hour_slice(spark, tables_small, "2024-11-25", "14").count()
    assert one > 0
    assert lake.silver(spark).count() == 2 * one
    folders = glob.glob(lake.silver_path.replace("file:", "") + "/transformation_date=*")
    assert [os.path.basename(f) for f in folders] == ["transformation_date=2024-11-26"]


def test_clustered_files_are_sorted(spark, tables_medium):
    stored = layers.clustered_write(spark, tables_medium).collect()
    by_file: dict[str, list] = {}
    for r in stored:
        by_file.setdefault(r.file_name, []).append((r.file_row, r.number))
    for rows in by_file.values():
        numbers = [n for _, n in sorted(rows)]
        keyed = [(n is not None, n if n is not None else 0) for n in numbers]
        assert keyed == sorted(keyed)
    assert len(stored) == read_table(spark, tables_medium, "raw_numbers").count()


def test_sized_write_uses_codec_and_few_files(spark, tables_medium):
    out = f"{fresh_dir(spark, 'test-sized')}/m"
    source = read_table(spark, tables_medium, "messages")
    sized_parquet_write(source, out, target_bytes=1_000_000)
    files = glob.glob(out.replace("file:", "") + "/*.parquet")
    total = sum(os.path.getsize(f) for f in files)
    assert all(os.path.getsize(f) <= 2_000_000 for f in files)
    assert len(files) <= total // 1_000_000 + 2
    assert pq.ParquetFile(files[0]).metadata.row_group(0).column(0).compression == "SNAPPY"
    assert spark.read.parquet(out).count() == source.count()


def test_hour_slice_is_pushed_to_the_scan(spark, tables_small):
    plan = layers.hour_slice(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ingestion_hour" in plan and "ingestion_ts" in plan


def test_spelling_runs_without_python(spark, tables_small):
    plan = layers.spell_french(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_new_checkpoint_keeps_older_data(spark, tables_small):
    root = fresh_dir(spark, "test-two-checkpoints")
    _record(spark, tables_small, f"{root}/topic", F.lit(True))
    lake = Lakehouse(f"{root}/lake")
    for run in ("first", "second"):
        ingest_available(spark, read_messages(spark, path=f"{root}/topic"), lake, f"{root}/ckpt-{run}")
    typed = ops.typed(read_table(spark, tables_small, "messages"))
    assert lake.raw(spark).count() == 2 * ops.valid_rows(typed).count()
    assert lake.raw(spark).select("stream_id").distinct().count() == 2


def test_results_do_not_depend_on_the_session_zone(spark, tables_medium):
    def snapshot():
        return (
            as_multiset(layers.hour_slice(spark, tables_medium).collect()),
            as_multiset(layers.unspellable_numbers(spark, tables_medium).collect()),
            as_multiset(intervals.interval_counters(read_table(spark, tables_medium, "metric_events"), 3600).collect()),
        )

    in_utc = snapshot()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        elsewhere = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert elsewhere == in_utc


def test_stream_counters_resume_from_checkpoint(spark, tables_medium):
    root = fresh_dir(spark, "test-counters-restart")
    events = read_table(spark, tables_medium, "metric_events")
    source = f"{root}/events"
    schema = events.schema

    def run():
        stream = spark.readStream.schema(schema).parquet(source)
        start_stream_counters(stream, f"{root}/log", f"{root}/ckpt", available_now=True).awaitTermination()

    middle = events.agg(F.percentile_approx(F.unix_micros("ts"), 0.5)).first()[0]
    events.where(F.unix_micros("ts") <= middle).write.mode("append").parquet(source)
    run()
    events.where(F.unix_micros("ts") > middle).write.mode("append").parquet(source)
    run()
    streamed = current_totals(spark, f"{root}/log")
    batch = intervals.interval_counters(events, 3600)
    assert as_multiset(streamed.collect()) == as_multiset(batch.collect())


def test_routed_batch_reads_back_from_both_layers(spark, tables_small):
    from numflow.plans import ingestion

    got = ingestion.route_batch(spark, tables_small, "2024-11-25 12:34:56")
    typed = ops.typed(read_table(spark, tables_small, "messages"), "partition", "offset")
    want = ops.routed(typed)
    assert got.columns == want.columns
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_raw_layer_as_of_a_batch(spark, tables_small):
    from numflow.operators.layers import as_of_batch

    root = fresh_dir(spark, "test-as-of-batch")
    _record(spark, tables_small, f"{root}/topic", F.lit(True))
    lake = Lakehouse(f"{root}/lake")
    ingest_available(spark, read_messages(spark, path=f"{root}/topic", max_per_trigger=1), lake, f"{root}/ckpt")
    raw = lake.raw(spark)
    sid = raw.select("stream_id").first()[0]
    per_batch = {r.batch_id: r.n for r in raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(per_batch) >= 2
    first = min(per_batch)
    assert as_of_batch(raw, sid, first).count() == per_batch[first]
    assert as_of_batch(raw, sid, max(per_batch)).count() == raw.count()
    plan = as_of_batch(raw, sid, first)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "batch_id" in plan


def test_streamed_member_estimates_equal_batch_estimates(spark, tables_medium):
    from numflow.streaming.counters import current_members, start_stream_members

    root = fresh_dir(spark, "test-members")
    events = read_table(spark, tables_medium, "metric_events")
    source = f"{root}/events"
    middle = events.agg(F.percentile_approx(F.unix_micros("ts"), 0.5)).first()[0]
    events.where(F.unix_micros("ts") <= middle).write.mode("append").parquet(source)

    def run():
        stream = spark.readStream.schema(events.schema).parquet(source)
        start_stream_members(stream, f"{root}/log", f"{root}/ckpt", available_now=True).awaitTermination()

    run()
    events.where(F.unix_micros("ts") > middle).write.mode("append").parquet(source)
    run()
    streamed = current_members(spark, f"{root}/log")
    batch = intervals.approx_interval_sets(events, 3600)
    assert as_multiset(streamed.collect()) == as_multiset(batch.collect())


def test_backfill_per_hour_equals_one_write(spark, tables_small):
    raw = read_table(spark, tables_small, "raw_numbers")
    one, each = (Lakehouse(fresh_dir(spark, f"test-backfill-{mode}")) for mode in ("one", "each"))
    transform.backfill(raw, one.silver_path, "2024-11-26 08:00:00")
    transform.backfill(raw, each.silver_path, "2024-11-26 08:00:00", per_hour=True)
    columns = ["ingestion_date", "ingestion_hour", "number", "number_to_french", "transformation_ts"]
    assert as_multiset(each.silver(spark).select(*columns).collect()) == as_multiset(
        one.silver(spark).select(*columns).collect()
    )


def test_the_first_hour_of_a_backfill_goes_ahead(spark, monkeypatch):
    running, before_first_ended, lock = set(), [], threading.Lock()

    def append(rows, path, writer):
        with lock:
            running.add(writer)
            if writer != 1 and 1 in running:
                before_first_ended.append(writer)
        time.sleep(0.2)
        with lock:
            running.discard(writer)

    monkeypatch.setattr(transform, "append_silver", append)
    stamp = F.timestamp_seconds(F.lit(1_732_492_800) + F.col("id") * 3600)
    hours = spark.range(4).select(F.col("id").cast("int").alias("number"), stamp.alias("ingestion_ts"), F.lpad(F.col("id").cast("string"), 2, "0").alias("ingestion_hour"))
    transform.backfill(hours, "unused", "2024-11-26 08:00:00", per_hour=True)
    assert not before_first_ended
