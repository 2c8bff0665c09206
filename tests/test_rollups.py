"""Daily figures from stored summaries against the events that the summaries replace."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from numflow.operators.rollups import daily_figures, read_summaries, store_summaries
from numflow.plans import monitoring
from tests.conftest import as_multiset

PERCENTILES = {"p50": 50, "p90": 90, "p99": 99, "p99_9": 99.9, "p99_95": 99.95, "p100": 100}


def check(figures, events) -> None:
    """Every figure within its stated error of the exact one."""
    events = events.dropna(subset=["value"])
    days = events.groupby(["metric", "kind", events.ts.dt.date])
    assert len(figures) == len(days)
    for row in figures:
        own = days.get_group((row.metric, row.kind, row.day))
        assert row.events == len(own)
        assert row.total is None if row.kind != "counter" else math.isclose(row.total, own.value.sum())
        assert row.last == (own.sort_values(["ts", "value"]).value.iloc[-1] if row.kind == "gauge" else None)
        if row.kind == "set":
            exact = own.value.nunique()
            assert abs(row.members - exact) <= (2 if exact < 40 else 0.05 * exact)
        for name, p in PERCENTILES.items():
            if row.kind != "timing":
                assert row[name] is None
                continue
            values = np.sort(own.value.to_numpy())
            first, last = np.searchsorted(values, row[name]) + 1, np.searchsorted(values, row[name], side="right")
            rank, slack = math.ceil(round(p * len(values) / 100, 6)), math.ceil(len(values) / 100) if p < 100 else 0
            assert row[name] in values and first - slack <= rank <= last + slack


def test_daily_figures(spark, tables_medium):
    events = monitoring.events_table(spark, tables_medium)
    check(monitoring.metric_rollups(spark, tables_medium).collect(), events.toPandas())


def test_late_events_and_repeated_loads(spark, tables_medium, tmp_path):
    events, path = monitoring.events_table(spark, tables_medium), str(tmp_path / "summaries")
    late = F.pmod(F.xxhash64("ts", "host"), F.lit(5)) == 0
    for load, rows in (("first", events.where(~late)), ("late", events.where(late)), ("late", events.where(late))):
        store_summaries(rows, path, load)
    check(daily_figures(read_summaries(spark, path)).collect(), events.toPandas())


def test_summaries_keep_their_size(spark, tmp_path):
    sizes = []
    for n in (200_000, 800_000):
        path = str(tmp_path / str(n))
        hour = F.timestamp_seconds(F.lit(0))
        rows = spark.range(n).select(hour.alias("ts"), F.lit("m").alias("metric"), F.explode(F.array(F.lit("set"), F.lit("timing"))).alias("kind"), F.col("id").cast("double").alias("value"))
        store_summaries(rows, path, "all")
        sizes.append(read_summaries(spark, path).agg(F.sum(F.octet_length("members") + F.octet_length("timings"))).first()[0])
    assert sizes[1] < 1.3 * sizes[0]


def test_no_events_give_no_figures(spark, tables_small, tmp_path):
    none = monitoring.events_table(spark, tables_small).where("false")
    store_summaries(none, str(tmp_path), "none")
    assert as_multiset(daily_figures(read_summaries(spark, str(tmp_path))).collect()) == []
