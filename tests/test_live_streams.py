"""Alerts and spelling while data streams in: late rows, replayed batches, stops and compaction."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from numflow.operators.alerts import sustained_alert, volume_alert
from numflow.operators.series import kept_samples
from numflow.plans.repair import compact_layers
from numflow.session import fresh_dir
from numflow.sources.tables import Lakehouse
from numflow.sources.writers import write_layer_batch
from numflow.streaming.alerts import AlertTracker, read_alerts
from numflow.streaming.silver import SilverWriter, start_live_spelling

START = datetime(2024, 11, 24, 23, 40, tzinfo=timezone.utc)
RULES = (
    "rule_id long, rule_name string, source string, metric string, measure string, op string, threshold double, "
    "hold_seconds int, step_seconds int"
)


def _expected(evaluated, time_col, flag_col, rules):
    """Alerts read off the evaluated steps one after the other."""
    alerts, steps = set(), {}
    for row in evaluated.collect():
        steps.setdefault(row.rule_id, []).append((row[time_col], row[flag_col], row.firing))
    for rule_id, rows in steps.items():
        rule, run = rules[rule_id], []
        step = timedelta(seconds=rule["step_seconds"])
        for row in [*sorted(rows), None]:
            if run and (row is None or not row[1] or row[0] - run[-1][0] != step):
                fired = [at for at, _, firing in run if firing]
                if fired:
                    alerts.add((rule_id, rule["rule_name"], run[0][0], fired[0], run[-1][0] + step if row else None))
                run = []
            if row and row[1]:
                run.append(row)
    return alerts


@pytest.mark.parametrize("source", ["samples", "metric_events"])
def test_alerts_do_not_depend_on_arrival(spark, source):
    draw = random.Random(5)
    rules = [
        (1, "few", "samples", "up", "series", "<", 2.0, 120, 60),
        (2, "silent", "samples", "absent", "series", "<", 1.0, 0, 300),
        (3, "many", "samples", "up", "series", ">=", 3.0, 60, 60),
        (4, "sum", "metric_events", "up", "sum", ">", 9.0, 60, 60),
        (5, "last", "metric_events", "up", "last", "<", 5.0, 100, 60),
        (6, "max", "metric_events", "up", "max", ">=", 8.0, 0, 300),
    ]
    rules = spark.createDataFrame(rules, RULES)
    rows = []
    for _ in range(160):
        at = START + timedelta(seconds=draw.randrange(3600))
        value = draw.choice([None, *map(float, range(10))])
        rows.append((at, "other" if draw.random() < 0.1 else "up", draw.choice("abc"), value))
    rows += rows[:5]
    draw.shuffle(rows)
    schema = "ts timestamp, metric string, instance string, value double"
    table, path = spark.createDataFrame(rows, schema), fresh_dir(spark, "test-alerts")
    tracker = AlertTracker(path, source, rules)
    # The second batch runs again, as after a crash, and the third brings no rows.
    for batch_id, part in ((0, rows[:60]), (1, rows[60:110]), (1, rows[60:110]), (2, []), (3, rows[110:])):
        tracker(spark.createDataFrame(part, schema), batch_id)
    if source == "samples":
        evaluated = sustained_alert(kept_samples(table), rules), "tick", "condition"
    else:
        evaluated = volume_alert(table, rules), "interval_start", "breach"
    expected = _expected(*evaluated, {r.rule_id: r for r in rules.collect()})
    got = [tuple(row) for row in read_alerts(spark, path).collect()]
    assert len(expected) > 2 and len(got) == len(set(got))
    assert set(got) == expected


class CrashAfterWrite(SilverWriter):
    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        raise RuntimeError("simulated crash before the batch is committed")


def test_live_spelling_takes_every_appended_row_once(spark):
    root = fresh_dir(spark, "test-live-silver")
    lake, hours = Lakehouse(f"{root}/lake"), [datetime(2024, 11, day, 7, tzinfo=timezone.utc) for day in (24, 25, 26)]

    def append(batch_id, at, numbers):
        rows = spark.createDataFrame([(n, at, "07") for n in numbers], "number int, ingestion_ts timestamp, ingestion_hour string")
        write_layer_batch(rows, lake.raw_path, rows.columns, "test", batch_id)

    def follow(**options):
        start_live_spelling(spark, lake, f"{root}/checkpoint", available_now=True, **options).awaitTermination()

    append(0, hours[0], [1, 1, -5])
    append(1, hours[1], [80])
    with pytest.raises(Exception, match="simulated crash"):
        follow(writer_class=CrashAfterWrite)
    follow()
    append(2, hours[0], [2])
    append(3, hours[0], [3])
    follow()
    compact_layers(spark, lake, "2024-11-26")
    append(4, hours[2], [9999])
    append(5, hours[0], [4])
    follow()
    silver = lake.silver(spark)
    got = sorted((str(r.ingestion_date), r.ingestion_hour, r.number) for r in silver.collect())
    old = [("2024-11-24", "07", n) for n in (-5, 1, 1, 2, 3, 4)]
    assert got == [*old, ("2024-11-25", "07", 80), ("2024-11-26", "07", 9999)]
    assert silver.select("transformation_ts").distinct().count() == 3
    assert silver.where("number_to_french is null").select("number").first()[0] == -5
    assert silver.where(F.col("number") == 1).first().number_to_french == "un"
