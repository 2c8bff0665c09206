"""Repair jobs on small lakes: what they change, what they leave alone, and what a crash halfway leaves behind."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from numflow.functions.clock import utc_date
from numflow.functions.sql import create_sql_functions
from numflow.operators import repair as ops
from numflow.operators.layers import with_spelling
from numflow.plans import ingestion, repair, transform, whole_run
from numflow.sources import revisions
from numflow.sources.tables import Lakehouse
from numflow.sources.writers import append_silver, write_layer_batch

START = datetime(2024, 11, 24, 8, 30, tzinfo=timezone.utc)
RAW = "number int, ingestion_ts timestamp, ingestion_hour string"
REJECTED = "invalid_number string, ingestion_ts timestamp, ingestion_hour string"


def at(hour: int, minute: int = 0) -> datetime:
    return START + timedelta(hours=hour, minutes=minute)


def batch(spark, schema, hour, values, minute=0):
    stamp = at(hour, minute)
    return spark.createDataFrame([(v, stamp, f"{stamp.hour:02d}") for v in values], schema).coalesce(1)


@pytest.fixture
def lake(tmp_path) -> Lakehouse:
    return Lakehouse(str(tmp_path / "lake"))


def add(lake, rows, number=0):
    path = lake.raw_path if "number" in rows.columns else lake.quarantine_path
    write_layer_batch(rows, path, rows.columns, "stream", number)


def spell(spark, lake, hour, run):
    transform.transform_hour(lake.raw(spark), lake.silver_path, str(at(hour).date()), at(hour).hour, run)


def numbers(rows, hour=None):
    if hour is not None:
        rows = rows.where(F.col("ingestion_hour") == f"{at(hour).hour:02d}")
    return sorted(r.number for r in rows.select("number").collect())


# Silver against raw


def test_silver_is_brought_back_in_step(spark, lake):
    for k, values in enumerate(([1, 2, 2], [3, 3], [4, 5], [6, 7], [8])):
        add(lake, batch(spark, RAW, k, values), k)
    run = datetime(2024, 11, 25, tzinfo=timezone.utc)
    for hour in (0, 0, 3):  # twice, missed, (cut short below), right, (other numbers below)
        spell(spark, lake, hour, run)
    wrong = spark.createDataFrame([(4, run, at(2).date(), "10"), (9, run, at(4).date(), "12"), (70, run, at(9).date(), "17")],
                                  "number int, transformation_ts timestamp, ingestion_date date, ingestion_hour string")
    append_silver(with_spelling(wrong).withColumn("transformation_date", utc_date("transformation_ts")), lake.silver_path)
    states = {r.ingestion_hour: r.state for r in ops.silver_coverage(lake.raw(spark), lake.silver(spark)).collect()}
    assert states == {"08": "excess", "09": "missed", "10": "partial", "11": "complete", "12": "complete", "17": "excess"}

    new = repair.repair_silver(spark, lake, "2024-11-26 08:00:00")
    assert numbers(new) == [1, 2, 2, 3, 3, 4, 5, 8]
    assert {r.number: r.number_to_french for r in new.collect()}[8] == "huit"
    assert numbers(lake.silver(spark)) == [1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 70]
    assert repair.repair_silver(spark, lake, "2024-11-26 09:00:00").count() == 0
    spell(spark, lake, 1, "2024-11-27 08:00:00")  # a run after the repair is added, as always
    assert numbers(lake.silver(spark), 1) == [3, 3, 3, 3]


# Doubled batches


def test_batches_written_twice_are_halved_once(spark, lake):
    add(lake, batch(spark, RAW, 0, [7, 7, 7, 7, 3, 3]), 0)
    add(lake, batch(spark, RAW, 0, [7, 7, 3], minute=1), 1)
    add(lake, batch(spark, RAW, 1, [5, 5]), 2)
    add(lake, batch(spark, REJECTED, 0, [None, None, "", "", "x", "x", "X", "X"]), 0)
    for _ in range(2):  # the second run finds nothing to do, though 7, 7 alone is even again
        repair.undo_retried_batches(spark, lake)
        assert numbers(lake.raw(spark)) == [3, 3, 5, 7, 7, 7, 7]
        assert Counter(r.invalid_number for r in lake.quarantine(spark).collect()) == Counter([None, "", "x", "X"])


def test_a_value_with_many_copies_is_dealt_to_several_tasks(spark):
    counted = spark.createDataFrame([("a", 25), ("b", 1), ("c", 10)], "v string, copies long")
    assert Counter(r.v for r in ops.repeated(counted, "copies", per_task=10).collect()) == {"a": 25, "b": 1, "c": 10}


# Quarantine


def test_replayed_payloads_move_in_one_step(spark, lake, monkeypatch):
    payloads = ["٤٢", " ７.５ ", "1e3", None, "", "word"]
    add(lake, batch(spark, REJECTED, 0, payloads))
    add(lake, batch(spark, REJECTED, 1, ["no"]), 1)
    add(lake, batch(spark, RAW, 0, [1]))

    def crash(*_):
        raise RuntimeError("simulated crash before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(revisions, "switch", crash)
        with pytest.raises(RuntimeError, match="simulated crash"):
            repair.replay_quarantine(spark, lake)
    assert numbers(lake.raw(spark)) == [1] and lake.quarantine(spark).count() == 7

    for _ in range(2):
        repair.replay_quarantine(spark, lake)
        assert numbers(lake.raw(spark)) == [1, 7, 42]
        assert Counter(r.invalid_number for r in lake.quarantine(spark).collect()) == Counter(["1e3", None, "", "word", "no"])
    assert {r.ingestion_ts for r in lake.raw(spark).collect()} == {at(0).replace(tzinfo=None)}
    add(lake, batch(spark, RAW, 0, [99], minute=5), 7)  # ingestion goes on in a repaired hour
    assert numbers(lake.raw(spark)) == [1, 7, 42, 99]


# Compaction


def test_closed_hours_are_merged_and_open_ones_kept(spark, lake):
    for k in range(6):
        add(lake, batch(spark, RAW, 0, range(10 * k, 10 * k + 10), minute=k), k)
        add(lake, batch(spark, RAW, 24, [k], minute=k), 10 + k)
    repair.undo_retried_batches(spark, lake)

    def files():
        rows = lake.raw(spark, files=True).groupBy("ingestion_date").agg(F.count_distinct("file_name").alias("n"))
        return [r.n for r in rows.orderBy("ingestion_date").collect()]

    before = numbers(lake.raw(spark))
    assert files() == [6, 6]
    repair.compact_layers(spark, lake, "2024-11-25")
    assert files() == [1, 6] and numbers(lake.raw(spark)) == before
    log = revisions.read_log(spark, lake.root).count()
    repair.compact_layers(spark, lake, "2024-11-25")  # nothing left to merge
    assert revisions.read_log(spark, lake.root).count() == log
    assert lake.raw(spark).where("stream_id = 'stream' and batch_id = 3").count() == 10


def test_large_hours_are_cut_near_the_target_size(spark, lake, monkeypatch):
    monkeypatch.setattr(repair, "RUN_ROWS", 50)
    for k in range(4):
        add(lake, batch(spark, RAW, 0, range(1000 * k, 1000 * k + 1000), minute=k), k)
    size = lake.raw(spark, files=True).agg(F.max("file_bytes")).first()[0]
    repair.compact_layers(spark, lake, "2024-11-25", target_bytes=2 * size)
    rows = lake.raw(spark, files=True)
    assert rows.select("file_name").distinct().count() == 2 and numbers(rows) == list(range(4000))


# From the topic


def _topic(spark):
    draw = random.Random(9)
    messages, log = [], []
    for partition in range(3):
        for offset in range(0, 400, 2):
            row = (str(draw.choice([1, 2, "x"])).encode(), "numbers-in", partition, offset, at(0) + timedelta(seconds=draw.randrange(9000)))
            messages += [row] * (1 + (offset % 50 == 0))
        start = 0
        for number, step in enumerate((300, 0, 7, 3, 20)):  # a backlog, an empty batch, small ones; the rest is untaken
            log += [(number, at(3, number), "numbers-in", partition, start, start + step)] * (1 + number % 2)
            start += step
    log.append((9, at(5), "numbers-in", 0, 290, 310))  # takes again what two earlier batches took
    return (
        spark.createDataFrame(messages, "value binary, topic string, partition int, offset long, timestamp timestamp"),
        spark.createDataFrame(log, "batch_id long, batch_ts timestamp, topic string, partition int, start_offset long, end_offset long"),
        messages, set(log),
    )


def test_ingest_delay_equals_brute_force(spark):
    messages, offsets, rows, log = _topic(spark)
    wanted = {}
    for number in {entry[0] for entry in log}:
        ranges = [entry for entry in log if entry[0] == number]
        delays = sorted(
            (entry[1] - stamp).total_seconds() for entry in ranges for _, _, partition, offset, stamp in rows
            if partition == entry[3] and entry[4] <= offset < entry[5]
        )
        middle = delays[(len(delays) + 1) // 2 - 1] if delays else None
        wanted[number] = (len(delays), delays[0] if delays else None, middle, delays[-1] if delays else None)
    got = ops.ingest_delay(messages, offsets)
    assert {r.batch_id: (r.records, r.min_delay, r.median_delay, r.max_delay) for r in got.collect()} == wanted
    assert "NestedLoop" not in got._jdf.queryExecution().executedPlan().toString()


def test_layers_are_rebuilt_from_the_topic(spark, lake):
    messages, offsets, rows, log = _topic(spark)
    add(lake, batch(spark, RAW, 3, [12345]))
    add(lake, batch(spark, REJECTED, 9, ["damaged"]))
    first = {}
    for _, stamp, _, partition, start, end in log:
        for value, _, p, offset, _ in rows:
            if p == partition and start <= offset < end:
                first[p, offset] = min(first.get((p, offset), (stamp, value)), (stamp, value))
    for _ in range(2):
        repair.rebuild_layers(spark, lake, messages, offsets)
        got = repair.both_layers(spark, lake).collect()
        assert Counter((r.number, r.invalid_number, r.ingestion_ts) for r in got) == Counter(
            (None if v == b"x" else int(v), "x" if v == b"x" else None, t.replace(tzinfo=None)) for t, v in first.values()
        )
        assert all(r.ingestion_hour == f"{r.ingestion_ts.hour:02d}" for r in got)


# SQL functions


def test_sql_functions_in_filters_groupings_and_joins(spark):
    create_sql_functions(spark)
    spark.createDataFrame([(" 71 ",), ("-.",), ("1e3",), (None,), ("10000",), ("0071.9",)], "p string").createOrReplaceTempView("payloads")
    got = spark.sql("SELECT parse_payload(p) n, spell_french(parse_payload(p)) f, count(*) c FROM payloads GROUP BY ALL").collect()
    assert {(r.n, r.f, r.c) for r in got} == {(71, "soixante-et-onze", 2), (0, "zéro", 1), (None, None, 2), (10000, None, 1)}
    joined = "SELECT * FROM payloads a JOIN payloads b ON parse_payload(a.p) = parse_payload(b.p) WHERE spell_french(parse_payload(a.p)) LIKE 'soix%'"
    assert spark.sql(joined).count() == 4


# The whole run


def test_a_stopped_run_spells_each_hour_once(spark, lake, monkeypatch):
    for k in range(3):
        add(lake, batch(spark, RAW, k, [k, k, 5]), k)
    spelled, whole = [], whole_run.transform_hour

    def stop_after_one(*arguments):
        if spelled:
            raise RuntimeError("simulated stop between two hours")
        spelled.append(whole(*arguments))

    with monkeypatch.context() as patch:
        patch.setattr(whole_run, "transform_hour", stop_after_one)
        with pytest.raises(RuntimeError, match="simulated stop"):
            whole_run.spell_new_hours(spark, lake)
    assert whole_run.spell_new_hours(spark, lake) == 2
    assert whole_run.spell_new_hours(spark, lake) == 0
    assert numbers(lake.silver(spark)) == numbers(lake.raw(spark)) == [0, 0, 1, 1, 2, 2, 5, 5, 5]


def test_whole_run_over_the_topic(spark, tables_small):
    got = {r.number: r for r in whole_run.elt_run(spark, tables_small).collect()}
    accepted = Counter(r.number for r in ingestion.valid_rows(spark, tables_small).collect())
    assert {n: r.raw_rows for n, r in got.items()} == accepted
    assert all(r.silver_rows == r.raw_rows for r in got.values())
    assert got[1].number_to_french == "un" and all(r.number_to_french is None for n, r in got.items() if not 0 <= n <= 9999)
