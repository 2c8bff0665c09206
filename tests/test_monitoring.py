"""Monitoring operators on hand-worked inputs and against brute-force evaluations of the tables."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F

from numflow.operators import alerts, intervals, relabel, series
from numflow.plans import monitoring

T0 = datetime(2024, 11, 24, tzinfo=timezone.utc)
SAMPLE_SCHEMA = "ts timestamp, metric string, job string, instance string, topic string, value double"


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def test_counter_rate_with_reset(spark):
    rows = [(at(s), "c", "kafka", "b1", None, v) for s, v in [(0, 10.0), (10, 40.0), (20, 5.0), (30, 25.0)]]
    rows.append((at(0), "c", "kafka", "b2", None, 7.0))  # one sample only: no rate
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    got = series.counter_rate(series.kept_samples(df, "c"), 60, 60).collect()
    assert len(got) == 1
    assert got[0].labels_text == "instance=b1,job=kafka"
    assert math.isclose(got[0].rate, (30 + 5 + 20) / 30)


def test_counter_rate_ignores_repeats_nan_and_null(spark):
    rows = [(at(s), "c", "kafka", "b1", "", v) for s, v in [(0, 1.0), (0, 1.0), (10, float("nan")), (20, None), (30, 4.0)]]
    got = series.counter_rate(series.kept_samples(spark.createDataFrame(rows, SAMPLE_SCHEMA), "c"), 60, 60).collect()
    assert [round(r.rate, 6) for r in got] == [0.1]


def test_sustained_alert_fires_after_hold(spark):
    # Series a reports at every tick, series b only at 0 s and 120 s: live counts 2, 1, 1, 1, 2.
    rows = [(at(s), "m", "flink", "a", None, 1.0) for s in (0, 30, 60, 90, 120)]
    rows += [(at(s), "m", "flink", "b", None, 1.0) for s in (0, 120)]
    samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    rules = spark.createDataFrame(
        [(1, "few", "samples", "m", "series", "<", 2.0, 60, 30)],
        "rule_id bigint, rule_name string, source string, metric string, measure string, op string, "
        "threshold double, hold_seconds int, step_seconds int",
    )
    got = alerts.sustained_alert(series.kept_samples(samples), rules).orderBy("tick").collect()
    assert [r.live_series for r in got] == [2, 1, 1, 1, 2]
    assert [r.condition for r in got] == [False, True, True, True, False]
    assert [r.firing for r in got] == [False, False, False, True, False]


def test_percentiles_nearest_rank(spark):
    events = spark.createDataFrame(
        [(at(i), "t", "timing", float(v), "h") for i, v in enumerate(range(1, 11))],
        "ts timestamp, metric string, kind string, value double, host string",
    )
    got = {r.p: r.value for r in intervals.interval_percentiles(events, 3600).collect()}
    assert got == {50.0: 5.0, 90.0: 9.0, 99.0: 10.0, 99.9: 10.0, 99.95: 10.0, 100.0: 10.0}


def test_relabel_example(spark):
    df = spark.createDataFrame(
        [(at(0), "kb-1:7071", "kafka.server<type=BrokerTopicMetrics, name=MessagesInPerSec, topic=click><>Count", 1.0),
         (at(0), "kb-1:7071", "java.lang<type=Memory><HeapMemoryUsage>used", 2.0)],
        "ts timestamp, instance string, raw_name string, value double",
    )
    got = relabel.relabel(df).collect()
    assert [(r.metric, r.labels_text) for r in got] == [
        ("kafka_server_brokertopicmetrics_messagesin_total", "topic=click")
    ]
    assert [r.raw_name for r in relabel.unmatched_names(df).collect()] == [
        "java.lang<type=Memory><HeapMemoryUsage>used"
    ]


def _python_relabel(name: str):
    for rule in relabel.BROKER_RULES:
        m = re.fullmatch(rule.pattern, name)
        if m is None:
            continue

        def expand(template: str) -> str:
            return re.sub(r"\$(\d)", lambda g: m.group(int(g.group(1))) or "", template)

        labels = sorted((expand(k), expand(v)) for k, v in rule.labels)
        text = ",".join(f"{k}={v}" for k, v in labels if v != "")
        return re.sub("[^a-z0-9:]+", "_", expand(rule.name).lower()), text
    return None


def test_relabel_matches_python_regex(spark, tables_medium):
    got = monitoring.relabel_metrics(spark, tables_medium)
    names = got.sparkSession.read.parquet(f"{tables_medium}/jmx_samples.parquet").select("raw_name").distinct()
    expected = {n: _python_relabel(n) for (n,) in names.collect()}
    by_name = (
        relabel.relabel(spark.read.parquet(f"{tables_medium}/jmx_samples.parquet"))
    )
    assert by_name.count() == got.count()
    renamed = spark.read.parquet(f"{tables_medium}/jmx_samples.parquet").select(
        "raw_name", relabel.rewrite(relabel.F.col("raw_name")).alias("m")
    ).distinct().collect()
    for row in renamed:
        want = expected[row.raw_name]
        have = None if row.m is None else (row.m.metric, row.m.labels_text)
        assert have == want, row.raw_name
    assert not got.where(F.col("metric").rlike("[^a-z0-9:_]")).count()
    unmatched = {r.raw_name for r in monitoring.unmatched_metric_names(spark, tables_medium).collect()}
    assert unmatched == {n for n, v in expected.items() if v is None}


def _runs_firing(frame: pd.DataFrame, time_col: str, flag_col: str, step: int, hold: int) -> list[bool]:
    out, start, prev = [], None, None
    for t, flag in zip(frame[time_col], frame[flag_col]):
        if flag:
            if start is None or prev is None or (t - prev).total_seconds() != step or not prev_flag:
                start = t
            out.append((t - start).total_seconds() >= hold)
        else:
            out.append(False)
        prev, prev_flag = t, flag
    return out


def test_volume_alert_against_pandas(spark, tables_medium):
    got = monitoring.volume_alert(spark, tables_medium).toPandas()
    events = pd.read_parquet(f"{tables_medium}/metric_events.parquet")
    rules = pd.read_parquet(f"{tables_medium}/alert_rules.parquet")
    rules = rules[rules.source == "metric_events"]
    ops = {"<": lambda a, b: a < b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b}
    for rule in rules.itertuples():
        ev = events[(events.metric == rule.metric) & events.value.notna()].copy()
        ev["start"] = ev.ts.dt.floor(f"{rule.step_seconds}s")
        ev = ev.sort_values(["ts", "value"])
        agg = ev.groupby("start").value.agg(["sum", "max", "last"]).reset_index()
        agg["measure_value"] = agg[rule.measure]
        agg["breach"] = ops[rule.op](agg.measure_value, rule.threshold)
        agg["firing"] = _runs_firing(agg, "start", "breach", rule.step_seconds, rule.hold_seconds)
        mine = got[got.rule_id == rule.rule_id].sort_values("interval_start")
        assert len(mine) == len(agg)
        assert list(mine.breach) == list(agg.breach)
        assert list(mine.firing) == list(agg.firing)
        assert all(abs(a - b) < 1e-6 * max(1, abs(b)) for a, b in zip(mine.measure_value, agg.measure_value))


def test_sustained_alert_against_pandas(spark, tables_medium):
    got = monitoring.sustained_alert(spark, tables_medium).toPandas()
    samples = pd.read_parquet(f"{tables_medium}/samples.parquet")
    kept = samples[samples.value.notna() & ~samples.value.isna()].copy()
    label_cols = ["job", "instance", "area", "gc", "topic", "job_name", "task_name", "metric_type"]
    kept["series"] = kept[label_cols].fillna("").astype(str).agg("|".join, axis=1)
    rules = pd.read_parquet(f"{tables_medium}/alert_rules.parquet")
    rules = rules[rules.source == "samples"]
    for rule in rules.itertuples():
        step = f"{rule.step_seconds}s"
        ticks = pd.date_range(kept.ts.min().floor(step), kept.ts.max().floor(step), freq=step)
        mine_rows = kept[kept.metric == rule.metric]
        live = mine_rows.assign(tick=mine_rows.ts.dt.floor(step)).groupby("tick").series.nunique()
        frame = pd.DataFrame({"tick": ticks})
        frame["live"] = frame.tick.map(live).fillna(0).astype(int)
        frame["cond"] = frame.live < rule.threshold
        frame["firing"] = _runs_firing(frame, "tick", "cond", rule.step_seconds, rule.hold_seconds)
        mine = got[got.rule_id == rule.rule_id].sort_values("tick")
        assert list(mine.live_series) == list(frame.live)
        assert list(mine.firing) == list(frame.firing)


def test_approximations_within_bounds(spark, tables_medium):
    exact = {(r.metric, r.window_start, r.p): r.value for r in monitoring.interval_percentiles(spark, tables_medium).collect()}
    approx = monitoring.approx_interval_percentiles(spark, tables_medium).collect()
    assert len(approx) == len(exact)
    events = pd.read_parquet(f"{tables_medium}/metric_events.parquet")
    timing = events[(events.kind == "timing") & events.value.notna()].copy()
    timing["w"] = timing.ts.dt.floor("3600s")
    groups = {k: sorted(g.value) for k, g in timing.groupby(["metric", "w"])}
    for r in approx:
        values = groups[(r.metric, pd.Timestamp(r.window_start).tz_localize("UTC"))]
        n = len(values)
        if r.p == 100.0:
            assert r.value == values[-1]
            continue
        want = max(1, math.ceil(r.p * n / 100 - 1e-9))
        lo = sum(1 for v in values if v < r.value) + 1
        hi = sum(1 for v in values if v <= r.value)
        slack = math.ceil(0.01 * n)
        assert lo - slack <= want <= hi + slack
    sets_exact = {(r.metric, r.window_start): r.members for r in monitoring.interval_sets(spark, tables_medium).collect()}
    for r in monitoring.approx_interval_sets(spark, tables_medium).collect():
        truth = sets_exact[(r.metric, r.window_start)]
        assert abs(r.members - truth) <= max(0.05 * truth, 2 if truth < 40 else 0)


def test_percentiles_of_a_dominant_window_are_exact(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    big = rng.integers(0, 5000, size=20000).astype(float)  # one hot window, many repeats
    rows = [(at(i % 3000), "hot", "timing", float(v), "h") for i, v in enumerate(big)]
    rows += [(at(7200 + i), "cold", "timing", float(v), "h") for i, v in enumerate([3.0, 1.0, 2.0])]
    rows += [(at(7300), "cold", "timing", None, "h")]
    events = spark.createDataFrame(rows, "ts timestamp, metric string, kind string, value double, host string")
    # Keep the range slices apart so that ranks are found across several slices of the hot window.
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.metric, r.p): r.value for r in intervals.interval_percentiles(events, 3600).collect()}
        slices = (
            events.where("kind = 'timing' AND value IS NOT NULL")
            .repartitionByRange("metric", "value")
            .select(intervals.F.spark_partition_id().alias("s"))
            .distinct()
            .count()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert slices > 2
    ordered = np.sort(big)
    for pp in intervals.TIMING_PERCENTILES:
        rank = max(1, -(-len(ordered) * pp // 10000))
        assert got[("hot", pp / 100.0)] == ordered[rank - 1]
    assert got[("cold", 50.0)] == 2.0 and got[("cold", 100.0)] == 3.0
    assert len(got) == 12


def _brute_force_rates(samples, range_s, step_s):
    out = {}
    by_series: dict[str, list] = {}
    for ts, inst, v in samples:
        if v is None or math.isnan(v):
            continue
        by_series.setdefault(inst, []).append((ts, v))
    for inst, pts in by_series.items():
        pts = sorted(set(pts))
        secs = [(t - T0).total_seconds() for t, _ in pts]
        lo = int(math.floor((min(secs) - range_s) / step_s)) * step_s
        for w in range(lo, int(max(secs)) + step_s, step_s):
            inside = [(s, v) for s, (_, v) in zip(secs, pts) if w <= s < w + range_s]
            if len(inside) < 2 or inside[-1][0] == inside[0][0]:
                continue
            growth = sum(b if b < a else b - a for (_, a), (_, b) in zip(inside, inside[1:]))
            out[(f"instance={inst},job=kafka", w)] = growth / (inside[-1][0] - inside[0][0])
    return out


def test_counter_rate_matches_brute_force_across_midnight(spark):
    import random

    rng = random.Random(11)
    rows = []
    start = 86_400 - 900  # fifteen minutes before the first midnight
    for inst in ("b1", "b2", "b3"):
        value = 0.0
        s = start + rng.randint(0, 20)
        while s < 86_400 + 900:
            value = 0.0 if rng.random() < 0.05 else value + rng.randint(0, 50)
            rows.append((at(s), "c", "kafka", inst, None, value))
            if rng.random() < 0.1:
                rows.append((at(s), "c", "kafka", inst, None, value))  # a stored copy
            s += rng.randint(5, 70)
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    kept = series.kept_samples(df, "c")
    for range_s, step_s in ((60, 60), (300, 60), (600, 120), (1800, 900)):
        got = {
            (r.labels_text, int((r.window_start.replace(tzinfo=timezone.utc) - T0).total_seconds())): r.rate
            for r in series.counter_rate(kept, range_s, step_s).collect()
        }
        want = _brute_force_rates([(r[0], r[3], r[5]) for r in rows], range_s, step_s)
        assert set(got) == set(want), (range_s, step_s)
        assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_latest_value_shows_missing_as_na(spark):
    rows = [
        (at(0), "up", "flink", "a", None, 5000.0), (at(60), "up", "flink", "a", None, None),
        (at(0), "up", "flink", "b", None, 1.0), (at(60), "up", "flink", "b", None, float("nan")),
        (at(0), "up", "flink", "c", None, None), (at(60), "up", "flink", "c", None, 61000.0),
    ]
    kept = series.kept_samples(spark.createDataFrame(rows, SAMPLE_SCHEMA), "up", keep_missing=True)
    got = {r.labels_text: (r.value, r.shown) for r in series.latest_value(kept).collect()}
    assert got["instance=a,job=flink"] == (None, "N/A")
    assert got["instance=b,job=flink"][1] == "N/A"
    assert got["instance=c,job=flink"] == (61000.0, "61000.000")


def test_runs_carry_across_blocks(spark):
    import random

    rng = random.Random(5)
    rows = []
    for rule, step, hold in ((1, 60, 180), (2, 300, 0), (3, 60, 600)):
        t = 0
        for _ in range(400):
            t += step if rng.random() > 0.05 else step * rng.randint(2, 4)  # occasional gaps
            rows.append((rule, at(t), rng.random() < 0.8, step, hold))
    frame = spark.createDataFrame(
        rows, "rule_id bigint, ts timestamp, flag boolean, step_seconds int, hold_seconds int"
    )
    whole = {(r.rule_id, r.ts): r.firing for r in alerts.mark_firing(frame, "ts", "flag", 10**9).collect()}
    for block_steps in (2, 3, 7, 64):
        split = {(r.rule_id, r.ts): r.firing for r in alerts.mark_firing(frame, "ts", "flag", block_steps).collect()}
        assert split == whole, block_steps
    expected = {}
    for rule in (1, 2, 3):
        mine = sorted((r for r in rows if r[0] == rule), key=lambda r: r[1])
        start = None
        prev = None
        for _, ts, flag, step, hold in mine:
            if flag:
                if prev is None or not prev[1] or (ts - prev[0]).total_seconds() != step or start is None:
                    start = ts
                expected[(rule, ts)] = (ts - start).total_seconds() >= hold
            else:
                expected[(rule, ts)] = False
                start = None
            prev = (ts, flag)
    assert {(k[0], k[1].replace(tzinfo=timezone.utc)): v for k, v in whole.items()} == expected


def test_rules_without_a_step_are_skipped(spark, tables_small):
    events = spark.read.parquet(f"{tables_small}/metric_events.parquet")
    rules = spark.createDataFrame(
        [(1, "ok", "metric_events", "ingest_rows_valid", "sum", ">", 0.0, 0, 3600),
         (2, "broken", "metric_events", "ingest_rows_valid", "sum", ">", 0.0, 0, 0)],
        "rule_id bigint, rule_name string, source string, metric string, measure string, op string, "
        "threshold double, hold_seconds int, step_seconds int",
    )
    got = alerts.volume_alert(events, rules).collect()
    assert got and {r.rule_id for r in got} == {1}


def test_relabel_rule_order_cases(spark):
    cases = {
        "kafka.server<type=ReplicaManager, name=UnderReplicatedPartitions><>Value":
            ("kafka_server_replicamanager_underreplicatedpartitions", ""),
        "kafka.network<type=RequestMetrics, name=RequestsPerSec, request=Produce><>Count":
            ("kafka_network_requestmetrics_requests_total", "request=Produce"),
        "kafka.server<type=FetcherLagMetrics, name=ConsumerLag, clientId=c1, topic=t, partition=0><>Value":
            ("kafka_server_fetcherlagmetrics_consumerlag", "clientId=c1,partition=0,topic=t"),
        "kafka.server<type=FetcherStats, name=BytesPerSec, clientId=c, brokerHost=h, brokerPort=9092><>Count":
            ("kafka_server_fetcherstats_bytespersec", "broker=h:9092,clientId=c"),
        "kafka.coordinator<type=GroupMetadataManager, name=NumGroups><>Value":
            ("kafka_coordinator_groupmetadatamanager_numgroups_value", ""),
        # The catch-all rule before the last one matches first: its greedy name group takes ", shard=3".
        "kafka.coordinator<type=GroupMetadataManager, name=NumOffsets, shard=3><>Value":
            ("kafka_coordinator_groupmetadatamanager_numoffsets_shard_3_value", ""),
        "kafka.log<type=Log, name=Size, topic=Orders, partition=2><>Value":
            ("kafka_log_size", "partition=2,topic=Orders"),
    }
    df = spark.createDataFrame([(at(0), "kb-1:7071", name, 1.0) for name in cases], "ts timestamp, instance string, raw_name string, value double")
    got = {
        r.raw_name: (r.m.metric, r.m.labels_text)
        for r in df.select("raw_name", relabel.rewrite(relabel.F.col("raw_name")).alias("m")).collect()
    }
    assert got == cases
