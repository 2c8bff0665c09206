"""Alert rules evaluated while samples and metric events stream in, with a log of the alerts.

No row comes too late. Every micro-batch stores its partial results by day, evaluates the days it touched anew,
and logs the alerts that this adds, corrects or withdraws. What a rule saw so far lies in these folders and not in
the stream's memory, so a hold time goes on across batches and restarts. All writes are keyed by the micro-batch:
one that runs again replaces what it left.

Each of the two sources has its own stream, folder and checkpoint. Stored results belong to the rules they were
made for: after a change of the rules, start with a new folder and checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from numflow.functions.clock import utc_date
from numflow.operators import alert_log as ops
from numflow.session import list_by_core
from numflow.sources.writers import replace_partitions

SOURCES = {"samples": ops.sample_partials, "metric_events": ops.event_partials}
KEY = ["rule_id", "active_since"]


class AlertTracker:
    """``foreachBatch`` callback that brings the alerts of one source up to date with a micro-batch."""

    def __init__(self, path: str, source: str, rules: DataFrame) -> None:
        self.path = f"{path}/{source}"
        self.source = source
        self.rules = ops.rules_of(rules, source)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, stamp = batch.sparkSession, F.lit(batch_id).cast("long").alias("batch_id")
        partials = SOURCES[self.source](batch, self.rules).select("*", utc_date("step_start").alias("day"), stamp)
        replace_partitions(partials, f"{self.path}/partials", ("day", "batch_id"))

        stored = _read(spark, f"{self.path}/partials", f"{ops.PARTIALS}, day date, batch_id long")
        # As many as the batch has days, read from the names of its folders.
        days = [row.day for row in stored.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        if not days:
            return
        spans = ops.day_spans(stored.where(F.col("day").isin(days)), self.rules)
        replace_partitions(spans.select("*", stamp), f"{self.path}/spans", ("batch_id",))
        self.write_changes(spark, batch_id)

    def write_changes(self, spark: SparkSession, batch_id: int) -> None:
        """Log every alert that differs from what earlier batches logged; one that is gone has no ``fired_at``."""
        current = self.current_alerts(spark).withColumn("now", F.lit(True))
        logged = newest_alerts(_read_log(spark, self.path).where(F.col("batch_id") < batch_id))
        known = logged.select(*KEY, F.struct("rule_name", "fired_at", "resolved_at").alias("known"))
        told = F.struct("rule_name", "fired_at", "resolved_at")
        changed = current.join(known, KEY, "full").where(F.col("now").isNull() | F.col("known").isNull() | ~told.eqNullSafe(F.col("known")))
        rows = changed.select(*[F.col(c) for c in current.columns if c != "now"], F.lit(batch_id).cast("long").alias("batch_id"))
        replace_partitions(rows.coalesce(1), f"{self.path}/log", ("batch_id",))

    def current_alerts(self, spark: SparkSession) -> DataFrame:
        """The alerts by the latest spans of every day."""
        spans = _read(spark, f"{self.path}/spans", f"{ops.SPANS}, day date, batch_id long")
        latest = spans.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
        spans = spans.join(latest, ["day", "batch_id"], "left_semi")
        if self.source != "samples":
            return ops.alerts_of_spans(spans, self.rules)
        seen = spans.where("rule_id is null").agg(F.min("first"), F.max("last")).first()
        return ops.alerts_of_spans(spans, self.rules, tuple(seen))


def start_alerts(
    rows: DataFrame,
    source: str,
    rules: DataFrame,
    path: str,
    checkpoint: str,
    *,
    trigger: str = "60 seconds",
    available_now: bool = False,
    tracker_class: type[AlertTracker] = AlertTracker,
) -> StreamingQuery:
    """Follow the stream ``rows`` of one source (``samples`` or ``metric_events``) and log its alerts under ``path``."""
    writer = rows.writeStream.foreachBatch(tracker_class(path, source, rules)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alert log of both sources as it stands: since when, when fired, when resolved (NULL while open)."""
    logs = [newest_alerts(_read_log(spark, f"{path}/{source}")) for source in SOURCES]
    return logs[0].unionByName(logs[1])


def newest_alerts(log: DataFrame) -> DataFrame:
    """The latest entry of every alert, without those that late rows made void."""
    entry = F.struct("rule_name", "fired_at", "resolved_at")
    newest = log.groupBy(*KEY).agg(F.max_by(entry, "batch_id").alias("entry")).where("entry.fired_at is not null")
    return newest.select("rule_id", "entry.rule_name", "active_since", "entry.fired_at", "entry.resolved_at")


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, f"{path}/log", f"{ops.ALERTS}, batch_id long")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A folder of results; no rows if no batch has written it yet."""
    try:
        return list_by_core(spark).read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
