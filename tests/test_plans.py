"""Plan shape of the batch jobs: everything runs in the JVM, filters reach the scans."""

from __future__ import annotations

import pytest

from numflow.plans import ingestion, layers, monitoring
from tests.conftest import as_multiset

LAZY_JOBS = {
    "type_numbers": ingestion.type_numbers,
    "ingest_reconciliation": ingestion.ingest_reconciliation,
    "producer_reject_share": ingestion.producer_reject_share,
    "topic_partition_balance": ingestion.topic_partition_balance,
    "spell_french": layers.spell_french,
    "spelled_number_counts": layers.spelled_number_counts,
    "hourly_layer_counts": layers.hourly_layer_counts,
    "top_rejected_payloads": layers.top_rejected_payloads,
    "interval_gauges": monitoring.interval_gauges,
    "interval_percentiles": monitoring.interval_percentiles,
    "volume_alert": monitoring.volume_alert,
    "sustained_alert": monitoring.sustained_alert,
    "counter_rate": monitoring.counter_rate,
    "topic_traffic_rates": monitoring.topic_traffic_rates_overview,
    "flink_gc_overhead": monitoring.flink_gc_overhead_overview,
    "relabel_metrics": monitoring.relabel_metrics,
    "series_summary": monitoring.series_summary,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_in_the_plan(spark, tables_small, name):
    plan = _plan(LAZY_JOBS[name](spark, tables_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_metric_filters_reach_the_samples_scan(spark, tables_small):
    plan = _plan(monitoring.counter_rate(spark, tables_small))
    assert "PushedFilters: [IsNotNull(metric), EqualTo(metric,process_cpu_seconds_total)" in plan


def test_named_metrics_filter_the_events_scan(spark, tables_small):
    metrics = ["ingest_rows_invalid", "ingest_backlog"]
    plan = _plan(monitoring.volume_alert(spark, tables_small, metrics))
    assert "In(metric," in plan
    every = monitoring.volume_alert(spark, tables_small)
    rules = monitoring.rules_table(spark, tables_small)
    own = every.join(rules.where(rules.metric.isin(metrics)), "rule_id", "left_semi")
    assert as_multiset(monitoring.volume_alert(spark, tables_small, metrics).collect()) == as_multiset(own.collect())


@pytest.mark.parametrize(
    "job", [monitoring.select_series, monitoring.scale_series, monitoring.series_summary, monitoring.counter_rate]
)
def test_series_are_aggregated_by_hash(spark, tables_small, job):
    assert "SortAggregate" not in _plan(job(spark, tables_small))
