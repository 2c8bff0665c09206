"""Monitoring jobs over the ``metric_events``, ``samples``, ``jmx_samples`` and ``alert_rules`` tables.

Collector-style interval aggregates, the dashboard panels of the broker and stream-processor boards, the
alert rules, and the broker exporter's renaming. Each job takes ``(spark, tables_dir)`` plus keyword
parameters and returns a DataFrame.

Panels evaluate their ranges on a fixed step. The boards use 1- and 5-minute ranges on a 60 s step;
``*_overview`` variants use 6-hour ranges on a 3-hour step, the resolution a multi-day chart needs
(and one where a slowly scraped series still has two samples per window).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.operators import alerts, intervals, relabel, rollups, series
from numflow.operators.conditions import last_reported
from numflow.session import fresh_dir, read_table, stream_path
from numflow.streaming.counters import current_totals, start_stream_counters

HOUR = 3600
OVERVIEW_RANGE = 6 * HOUR
OVERVIEW_STEP = 3 * HOUR


def events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric events as received by the collector."""
    return read_table(spark, tables_dir, "metric_events")


def samples_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scraped samples."""
    return read_table(spark, tables_dir, "samples")


def rules_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert rules."""
    return read_table(spark, tables_dir, "alert_rules")


# ---- collector intervals over metric events -------------------------------------------------------


def interval_counters(spark: SparkSession, tables_dir: str, interval_seconds: int = HOUR) -> DataFrame:
    """Counter totals per metric and interval."""
    return intervals.interval_counters(events_table(spark, tables_dir), interval_seconds)


def interval_gauges(spark: SparkSession, tables_dir: str, interval_seconds: int = HOUR) -> DataFrame:
    """Last gauge reading per metric and interval."""
    return intervals.interval_gauges(events_table(spark, tables_dir), interval_seconds)


def interval_sets(spark: SparkSession, tables_dir: str, interval_seconds: int = HOUR) -> DataFrame:
    """Distinct set members per metric and interval."""
    return intervals.interval_sets(events_table(spark, tables_dir), interval_seconds)


def approx_interval_sets(spark: SparkSession, tables_dir: str, interval_seconds: int = HOUR) -> DataFrame:
    """Estimated distinct set members per metric and interval."""
    return intervals.approx_interval_sets(events_table(spark, tables_dir), interval_seconds)


def interval_percentiles(spark: SparkSession, tables_dir: str, interval_seconds: int = HOUR) -> DataFrame:
    """Exact timing percentiles per metric and interval."""
    return intervals.interval_percentiles(events_table(spark, tables_dir), interval_seconds)


def approx_interval_percentiles(
    spark: SparkSession, tables_dir: str, interval_seconds: int = HOUR
) -> DataFrame:
    """Approximate timing percentiles per metric and interval (exact maximum)."""
    return intervals.approx_interval_percentiles(events_table(spark, tables_dir), interval_seconds)


def volume_alert(spark: SparkSession, tables_dir: str, metrics: list[str] | None = None) -> DataFrame:
    """Metric-event alert rules evaluated per interval, with breach and firing flags; all, or those on ``metrics``."""
    return alerts.volume_alert(events_table(spark, tables_dir), rules_table(spark, tables_dir), metrics)


def metric_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store hourly summaries of the metric events, and derive the daily figures from them alone."""
    path = fresh_dir(spark, "metric-summaries")
    rollups.store_summaries(events_table(spark, tables_dir), path, "all")
    return rollups.daily_figures(rollups.read_summaries(spark, path))


def batch_conditions(spark: SparkSession, tables_dir: str, lookback_seconds: int = 3600) -> DataFrame:
    """Each ingest batch's duration with the backlog and row counts that its host last reported before it."""
    reported = {"backlog": "ingest_backlog", "valid_rows": "ingest_rows_valid", "invalid_rows": "ingest_rows_invalid"}
    return last_reported(events_table(spark, tables_dir), "ingest_batch_ms", "batch_ms", reported, lookback_seconds)


def stream_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the metric events through the live hourly counters and read the final totals."""
    root = fresh_dir(spark, "stream-counters")
    events = (
        spark.readStream.schema(events_table(spark, tables_dir).schema)
        .parquet(stream_path(tables_dir, "metric_events"))
    )
    query = start_stream_counters(
        events, f"{root}/changelog", f"{root}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return current_totals(spark, f"{root}/changelog")


# ---- series over samples -------------------------------------------------------------------------


def select_series(
    spark: SparkSession,
    tables_dir: str,
    metric: str = "kafka_server_brokertopicmetrics_messagesin_total",
    matchers: Sequence[series.Matcher] = (("job", "=", "kafka"), ("topic", "!=", "")),
) -> DataFrame:
    """Samples of one metric that satisfy label matchers."""
    kept = series.kept_samples(samples_table(spark, tables_dir), metric, matchers)
    return series.select_series(kept)


def scale_series(
    spark: SparkSession,
    tables_dir: str,
    metric: str = "flink_jobmanager_Status_JVM_GarbageCollector_PS_Scavenge_Time",
    divisor: float = 1000.0,
) -> DataFrame:
    """Samples of one metric divided by a constant."""
    kept = series.kept_samples(samples_table(spark, tables_dir), metric)
    return series.scale_series(kept, divisor)


def combine_series(
    spark: SparkSession,
    tables_dir: str,
    metric_a: str = "flink_taskmanager_Status_JVM_GarbageCollector_G1_Old_Generation_Time",
    metric_b: str = "flink_taskmanager_Status_JVM_GarbageCollector_G1_Young_Generation_Time",
    step_seconds: int = HOUR,
) -> DataFrame:
    """Sum of two metrics per shared label set and time bucket."""
    kept = series.kept_samples(samples_table(spark, tables_dir), [metric_a, metric_b])
    return series.combine_series(kept, metric_a, metric_b, step_seconds)


def sum_without(
    spark: SparkSession,
    tables_dir: str,
    metric: str = "jvm_memory_bytes_used",
    without: Sequence[str] = ("area",),
    step_seconds: int = HOUR,
    matchers: Sequence[series.Matcher] = (),
) -> DataFrame:
    """Per time bucket, a metric summed over series that differ only in the dropped labels."""
    kept = series.kept_samples(samples_table(spark, tables_dir), metric, matchers)
    summed = series.sum_without(series.on_grid(kept, step_seconds), without, "bucket_start")
    return summed.select("bucket_start", "labels_text", "value")


def live_series_count(
    spark: SparkSession,
    tables_dir: str,
    metric: str = "flink_taskmanager_Status_JVM_CPU_Time",
    step_seconds: int = HOUR,
) -> DataFrame:
    """Series of one metric reporting in each step, silent steps included as 0."""
    kept = series.kept_samples(samples_table(spark, tables_dir))
    return series.live_series_count(kept, metric, step_seconds)


# Stream-processor memory panels: job manager and task manager heap and non-heap use.
FLINK_MEMORY_METRICS = (
    "flink_jobmanager_Status_JVM_Memory_Heap_Used",
    "flink_jobmanager_Status_JVM_Memory_NonHeap_Used",
    "flink_taskmanager_Status_JVM_Memory_Heap_Used",
    "flink_taskmanager_Status_JVM_Memory_NonHeap_Used",
)


def series_summary(
    spark: SparkSession,
    tables_dir: str,
    metrics: Sequence[str] = FLINK_MEMORY_METRICS,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
) -> DataFrame:
    """Min, max, mean and current value per series over [start, end) (whole history by default)."""
    kept = series.kept_samples(samples_table(spark, tables_dir), list(metrics))
    return series.series_summary(kept, start, end)


def latest_value(
    spark: SparkSession, tables_dir: str, metric: str = "flink_jobmanager_job_uptime"
) -> DataFrame:
    """Latest sample per series of one metric, missing values shown as N/A."""
    kept = series.kept_samples(samples_table(spark, tables_dir), metric, keep_missing=True)
    return series.latest_value(kept)


def counter_rate(
    spark: SparkSession,
    tables_dir: str,
    metric: str = "process_cpu_seconds_total",
    range_seconds: int = OVERVIEW_RANGE,
    step_seconds: int = OVERVIEW_STEP,
    matchers: Sequence[series.Matcher] = (),
) -> DataFrame:
    """Per-second counter growth per series over sliding ranges."""
    kept = series.kept_samples(samples_table(spark, tables_dir), metric, matchers)
    return series.counter_rate(kept, range_seconds, step_seconds).select(
        "metric", "labels_text", "window_start", "rate"
    )


def sustained_alert(spark: SparkSession, tables_dir: str, metrics: list[str] | None = None) -> DataFrame:
    """Series-count alert rules evaluated per tick, with condition and firing flags; all, or those on ``metrics``."""
    kept = series.kept_samples(samples_table(spark, tables_dir))
    return alerts.sustained_alert(kept, rules_table(spark, tables_dir), metrics)


# ---- dashboard panels ----------------------------------------------------------------------------


def broker_cpu_rate(
    spark: SparkSession, tables_dir: str, range_seconds: int = 60, step_seconds: int = 60
) -> DataFrame:
    """Broker CPU panel: per-second CPU time growth per broker process."""
    return counter_rate(
        spark, tables_dir, "process_cpu_seconds_total", range_seconds, step_seconds,
        (("job", "=", "kafka"),),
    ).select("labels_text", "window_start", "rate")


def broker_cpu_rate_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broker CPU panel at overview resolution (6 h ranges, 3 h step)."""
    return broker_cpu_rate(spark, tables_dir, OVERVIEW_RANGE, OVERVIEW_STEP)


def broker_memory(spark: SparkSession, tables_dir: str, step_seconds: int = 60) -> DataFrame:
    """Broker memory panel: JVM memory used per broker, summed over memory areas."""
    return sum_without(
        spark, tables_dir, "jvm_memory_bytes_used", ("area",), step_seconds, (("job", "=", "kafka"),)
    )


def broker_memory_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broker memory panel on a 1 h grid."""
    return broker_memory(spark, tables_dir, HOUR)


def _summed_rates(
    kept: DataFrame, without: Sequence[str], range_seconds: int, step_seconds: int, by_metric: bool
) -> DataFrame:
    rates = series.counter_rate(kept, range_seconds, step_seconds).withColumnRenamed("rate", "value")
    return series.sum_without(rates, without, "window_start", by_metric=by_metric).withColumnRenamed(
        "value", "rate"
    )


def broker_gc_rate(
    spark: SparkSession, tables_dir: str, range_seconds: int = 300, step_seconds: int = 60
) -> DataFrame:
    """Broker GC panel: per-second time in garbage collection per broker, summed over collectors."""
    kept = series.kept_samples(
        samples_table(spark, tables_dir), "jvm_gc_collection_seconds_sum", (("job", "=", "kafka"),)
    )
    return _summed_rates(kept, ("gc",), range_seconds, step_seconds, False).select(
        "labels_text", "window_start", "rate"
    )


def broker_gc_rate_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broker GC panel at overview resolution (6 h ranges, 3 h step)."""
    return broker_gc_rate(spark, tables_dir, OVERVIEW_RANGE, OVERVIEW_STEP)


# Topic traffic panels: messages in, bytes in and bytes out per topic.
TOPIC_TRAFFIC_METRICS = (
    "kafka_server_brokertopicmetrics_messagesin_total",
    "kafka_server_brokertopicmetrics_bytesin_total",
    "kafka_server_brokertopicmetrics_bytesout_total",
)


def topic_traffic_rates(
    spark: SparkSession, tables_dir: str, range_seconds: int = 300, step_seconds: int = 60
) -> DataFrame:
    """Topic panels: per-second traffic per topic, summed over brokers."""
    kept = series.kept_samples(
        samples_table(spark, tables_dir),
        list(TOPIC_TRAFFIC_METRICS),
        (("job", "=", "kafka"), ("topic", "!=", "")),
    )
    return _summed_rates(kept, ("instance",), range_seconds, step_seconds, True).select(
        "metric", "labels_text", "window_start", "rate"
    )


def topic_traffic_rates_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic traffic panels at overview resolution (6 h ranges, 3 h step)."""
    return topic_traffic_rates(spark, tables_dir, OVERVIEW_RANGE, OVERVIEW_STEP)


def flink_memory_panels(
    spark: SparkSession,
    tables_dir: str,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
) -> DataFrame:
    """Heap and non-heap memory panels: min, max, mean and current per series."""
    return series_summary(spark, tables_dir, FLINK_MEMORY_METRICS, start, end)


# GC overhead panels: the two collectors' millisecond counters of each stream-processor role.
GC_COLLECTORS = {
    "jobmanager": (
        "flink_jobmanager_Status_JVM_GarbageCollector_PS_MarkSweep_Time",
        "flink_jobmanager_Status_JVM_GarbageCollector_PS_Scavenge_Time",
    ),
    "taskmanager": (
        "flink_taskmanager_Status_JVM_GarbageCollector_G1_Old_Generation_Time",
        "flink_taskmanager_Status_JVM_GarbageCollector_G1_Young_Generation_Time",
    ),
}


def flink_gc_overhead(
    spark: SparkSession, tables_dir: str, range_seconds: int = 300, step_seconds: int = 60
) -> DataFrame:
    """Fraction of time spent in both collectors: rate(a)/1000 + rate(b)/1000 where both have a rate."""
    role_of = {m: role for role, pair in GC_COLLECTORS.items() for m in pair}
    first = {pair[0] for pair in GC_COLLECTORS.values()}
    kept = series.kept_samples(samples_table(spark, tables_dir), list(role_of))
    rates = series.counter_rate(kept, range_seconds, step_seconds)
    role = F.create_map(*[x for m, r in role_of.items() for x in (F.lit(m), F.lit(r))])
    tagged = rates.select(
        role[F.col("metric")].alias("role"),
        F.col("metric").isin(list(first)).alias("is_a"),
        "labels_text",
        "window_start",
        (F.col("rate") / 1000.0).alias("seconds_per_second"),
    )
    both = tagged.groupBy("role", "labels_text", "window_start").agg(
        F.max(F.when(F.col("is_a"), F.col("seconds_per_second"))).alias("a"),
        F.max(F.when(~F.col("is_a"), F.col("seconds_per_second"))).alias("b"),
    )
    return both.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        "role", "labels_text", "window_start", (F.col("a") + F.col("b")).alias("gc_fraction")
    )


def flink_gc_overhead_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The GC overhead panels at overview resolution (6 h ranges, 3 h step)."""
    return flink_gc_overhead(spark, tables_dir, OVERVIEW_RANGE, OVERVIEW_STEP)


# Task bytes panels: per-task local bytes in and bytes out per second.
TASK_BYTES_METRICS = (
    "flink_taskmanager_job_task_numBytesInLocalPerSecond",
    "flink_taskmanager_job_task_numBytesOutPerSecond",
)
# The job the enrichment board shows by default.
DEFAULT_JOB_NAME = "number-enrich"


def flink_task_bytes(spark: SparkSession, tables_dir: str, job_name: str = DEFAULT_JOB_NAME) -> DataFrame:
    """Task bytes-in and bytes-out samples of one named job."""
    kept = series.kept_samples(
        samples_table(spark, tables_dir), list(TASK_BYTES_METRICS), (("job_name", "=", job_name),)
    )
    return series.select_series(kept)


def flink_operator_events(
    spark: SparkSession, tables_dir: str, metric: str = "flink_taskmanager_job_task_operator_events"
) -> DataFrame:
    """Events panel (or, with the histogram metric, the precomputed-quantiles panel) as scraped."""
    kept = series.kept_samples(samples_table(spark, tables_dir), metric)
    return series.select_series(kept).select("ts", "labels_text", "value")


def flink_job_uptime(spark: SparkSession, tables_dir: str, job_name: str = DEFAULT_JOB_NAME) -> DataFrame:
    """Uptime panel: latest uptime of the job, in milliseconds and seconds, N/A when missing."""
    kept = series.kept_samples(
        samples_table(spark, tables_dir),
        "flink_jobmanager_job_uptime",
        (("job_name", "=", job_name),),
        keep_missing=True,
    )
    latest = series.latest_value(kept)
    return latest.select(
        "labels_text", "ts", "value", (F.col("value") / 1000.0).alias("uptime_seconds"), "shown"
    )


# ---- broker exporter renaming --------------------------------------------------------------------


def relabel_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker bean reads renamed by the exporter rules."""
    return relabel.relabel(read_table(spark, tables_dir, "jmx_samples"))


def unmatched_metric_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker bean names that no exporter rule matches."""
    return relabel.unmatched_names(read_table(spark, tables_dir, "jmx_samples"))
