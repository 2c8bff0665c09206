"""Layer reports on small hand-built rows, odd ones included."""

from __future__ import annotations

from datetime import datetime, timezone

from numflow.operators import layers

RAW_SCHEMA = "number int, ingestion_ts timestamp, ingestion_hour string"
QUARANTINE_SCHEMA = "invalid_number string, ingestion_ts timestamp, ingestion_hour string"


def utc(y, mo, d, h, mi=0):
    return datetime(y, mo, d, h, mi, tzinfo=timezone.utc)


RAW_ROWS = [
    (7, utc(2024, 11, 25, 7, 5), "07"),
    (7, utc(2024, 11, 25, 7, 5), "07"),          # an exact repeat
    (-3, utc(2024, 11, 25, 7, 10), "07"),
    (10000, utc(2024, 11, 25, 7, 20), "07"),
    (None, utc(2024, 11, 25, 7, 30), "07"),
    (42, utc(2024, 11, 25, 7, 40), "08"),        # hour label one ahead of the clock
    (1, utc(2024, 11, 25, 23, 59), "23"),
    (2, utc(2024, 11, 26, 0, 0), "00"),
]


def test_hour_slice_uses_stored_hour_and_pads(spark):
    raw = spark.createDataFrame(RAW_ROWS, RAW_SCHEMA)
    for hour in ("7", "07", 7):
        got = sorted((r.number is None, r.number or 0) for r in layers.hour_slice(raw, "2024-11-25", hour).collect())
        assert got == [(False, -3), (False, 7), (False, 7), (False, 10000), (True, 0)]
    assert [r.number for r in layers.hour_slice(raw, "2024-11-25", "08").collect()] == [42]
    assert layers.hour_slice(raw, "2024-11-26", "23").count() == 0


def test_unspellable_and_spelled_counts(spark):
    raw = spark.createDataFrame(RAW_ROWS, RAW_SCHEMA)
    report = {
        (str(r.ingestion_date), r.ingestion_hour): (r.total_rows, r.negative_rows, r.too_large_rows, r.null_rows)
        for r in layers.unspellable_numbers(raw).collect()
    }
    assert report[("2024-11-25", "07")] == (5, 1, 1, 1)
    assert report[("2024-11-25", "08")] == (1, 0, 0, 0)
    assert report[("2024-11-26", "00")] == (1, 0, 0, 0)
    counts = {
        r.number: (r.number_to_french, r.occurrences)
        for r in layers.spelled_number_counts(layers.hour_slice(raw, "2024-11-25", "07")).collect()
    }
    assert counts == {7: ("sept", 2), -3: (None, 1), 10000: (None, 1)}


def test_top_rejected_ties_and_null_last(spark):
    day = utc(2024, 11, 25, 3)
    payloads = ["b", "a", "a", "b", None, None, "", " ", "é", "Z"]
    rows = [(p, day, "03") for p in payloads]
    got = layers.top_rejected_payloads(spark.createDataFrame(rows, QUARANTINE_SCHEMA), k=4).collect()
    assert [(r.rank, r.invalid_number, r.occurrences) for r in got] == [
        (1, "a", 2), (2, "b", 2), (3, None, 2), (4, "", 1)
    ]


def test_layer_counts_full_outer(spark):
    raw = spark.createDataFrame(RAW_ROWS, RAW_SCHEMA)
    rejected = spark.createDataFrame(
        [("x", utc(2024, 11, 25, 7, 1), "07"), ("y", utc(2024, 11, 27, 1), "01")], QUARANTINE_SCHEMA
    )
    got = {
        (str(r.ingestion_date), r.ingestion_hour): (r.raw_rows, r.quarantine_rows, r.reject_share)
        for r in layers.hourly_layer_counts(raw, rejected).collect()
    }
    assert got[("2024-11-25", "07")] == (5, 1, 1 / 6)
    assert got[("2024-11-27", "01")] == (0, 1, 1.0)
    assert got[("2024-11-26", "00")] == (1, 0, 0.0)


def test_preview_orders_nulls_last(spark):
    rows = RAW_ROWS + [(None, utc(2024, 11, 24, 1), "01"), (5, utc(2024, 11, 24, 1), "01")]
    got = layers.preview_rows(spark.createDataFrame(rows, RAW_SCHEMA), 4).collect()
    assert [(r.rank, r.number) for r in got] == [(1, 5), (2, None), (3, 7), (4, 7)]
