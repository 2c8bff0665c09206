"""Interval aggregates on small hand-built events, odd ones included."""

from __future__ import annotations

from datetime import datetime, timezone

from numflow.operators import intervals

SCHEMA = "ts timestamp, metric string, kind string, value double, host string"


def utc(h, mi=0, s=0):
    return datetime(2024, 11, 25, h, mi, s, tzinfo=timezone.utc)


def test_counters_skip_nulls_and_keep_all_null_windows(spark):
    rows = [
        (utc(1, 0), "c", "counter", 2.0, "a"), (utc(1, 30), "c", "counter", None, "b"),
        (utc(1, 59, 59), "c", "counter", 3.0, "a"), (utc(1, 59, 59), "c", "counter", 3.0, "a"),  # a repeat counts
        (utc(2, 0), "c", "counter", None, "a"),
        (utc(2, 10), "g", "gauge", 5.0, "a"),
    ]
    got = {(r.metric, r.window_start.hour): r.total for r in intervals.interval_counters(spark.createDataFrame(rows, SCHEMA), 3600).collect()}
    assert got == {("c", 1): 8.0, ("c", 2): None}


def test_gauges_latest_reading_ties_to_larger(spark):
    rows = [
        (utc(3, 1), "g", "gauge", 1.0, "a"), (utc(3, 50), "g", "gauge", 4.0, "a"),
        (utc(3, 50), "g", "gauge", 9.0, "b"), (utc(3, 55), "g", "gauge", None, "a"),
        (utc(4, 5), "g", "gauge", None, "a"),
    ]
    got = {(r.window_start.hour): r.value for r in intervals.interval_gauges(spark.createDataFrame(rows, SCHEMA), 3600).collect()}
    assert got == {3: 9.0}


def test_sets_count_distinct_members(spark):
    rows = [
        (utc(5, 1), "s", "set", 1.0, "a"), (utc(5, 2), "s", "set", 1.0, "b"),
        (utc(5, 3), "s", "set", 2.0, "a"), (utc(5, 4), "s", "set", None, "a"),
        (utc(6, 0), "s", "set", None, "a"),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    exact = {r.window_start.hour: r.members for r in intervals.interval_sets(frame, 3600).collect()}
    approx = {r.window_start.hour: r.members for r in intervals.approx_interval_sets(frame, 3600).collect()}
    assert exact == {5: 2, 6: 0}
    assert approx == exact
