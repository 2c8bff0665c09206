"""Repair jobs over a stored lake. Each one changes all hours it has to in a single step, in every layer it
touches (see ``numflow.sources.revisions``): a job that stops halfway has changed nothing and is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.functions.clock import utc_date, utc_instant
from numflow.operators import repair as ops
from numflow.plans.transform import run_time_or_now, spelled
from numflow.session import saved
from numflow.sources import revisions
from numflow.sources.revisions import HOUR, Change
from numflow.sources.tables import Lakehouse
from numflow.sources.writers import TARGET_FILE_BYTES

#: Each layer's column of values.
VALUES = {"raw": "number", "quarantine": "invalid_number"}
#: Stream id of rows whose doubled batch was halved; such a batch is never halved again.
HALVED = "retry-undone"
#: Neighbouring rows of a file that stay together when it is merged with others.
RUN_ROWS = 10_000


def both_layers(spark: SparkSession, lake: Lakehouse, *more: str) -> DataFrame:
    """All raw and quarantine rows as they stand: ``(layer, number, invalid_number, ingestion_ts, ingestion_hour)``."""
    rows = [layer.select(*VALUES.values(), "ingestion_ts", "ingestion_hour", *more, F.lit(name).alias("layer")) for name, layer in (
        ("raw", lake.raw(spark, files=bool(more)).withColumn("invalid_number", F.lit(None).cast("string"))),
        ("quarantine", lake.quarantine(spark, files=bool(more)).withColumn("number", F.lit(None).cast("int"))),
    )]
    return rows[0].unionByName(rows[1]).select("layer", *VALUES.values(), "ingestion_ts", "ingestion_hour", *more)


def repair_silver(spark: SparkSession, lake: Lakehouse, run_time: str | datetime | None = None) -> DataFrame:
    """Spell every hour anew that the spelling job missed, wrote in part or wrote twice; returns the new rows.

    They replace all silver rows of these hours. Other hours keep theirs, also those whose raw rows are gone. A
    run that the hourly job adds to such an hour afterwards is kept, as after any other append.
    """
    stamp = run_time_or_now(run_time)
    raw, silver = lake.raw(spark), lake.silver(spark)
    hours = saved(ops.hours_out_of_step(raw, silver), "hours-out-of-step")
    if not hours.isEmpty():
        latest = revisions.replaced_hours(silver.join(hours, list(HOUR), "left_semi"), "transformation_ts")
        until = F.greatest("replaced_until", F.lit(utc_instant(stamp)).cast("timestamp"))
        rows = spelled(raw.join(hours, list(HOUR), "left_semi"), stamp).select(*silver.columns)
        replaced = hours.join(latest, list(HOUR), "left").select(*HOUR, until.alias("replaced_until"))
        revisions.revise(spark, lake.root, {"silver": Change(rows, replaced)})
    return lake.silver(spark).join(hours, list(HOUR), "left_semi").select(
        *HOUR, "number", "number_to_french", "transformation_ts"
    )


def undo_retried_batches(spark: SparkSession, lake: Lakehouse) -> None:
    """Halve every batch of the raw and quarantine layers that a retry wrote twice.

    See ``numflow.operators.repair.batch_values`` for how such a batch is told from equal values that really
    arrived more than once. Its rows lose their place in the topic, as a count does not tell the copies apart.
    All other rows are kept as they are.
    """
    changes = {}
    for name, layer in (("raw", lake.raw(spark)), ("quarantine", lake.quarantine(spark))):
        unmended = layer.where(F.coalesce(F.col("stream_id") != HALVED, F.lit(True)))
        doubled = saved(ops.batch_values(unmended, VALUES[name]).where("doubled"), "doubled-batches")
        if doubled.isEmpty():
            continue
        batch = ["ingestion_ts", "ingestion_hour"]
        hours = doubled.select(utc_date("ingestion_ts").alias("ingestion_date"), "ingestion_hour").distinct()
        affected = layer.join(hours, list(HOUR), "left_semi")
        once = doubled.select(VALUES[name], *batch, (F.col("copies") / 2).cast("long").alias("copies"))
        halved = ops.repeated(once, "copies").withColumn("ingestion_date", utc_date("ingestion_ts")).withColumn("stream_id", F.lit(HALVED))
        mended = affected.where(F.col("stream_id").eqNullSafe(HALVED))
        others = affected.where(~F.col("stream_id").eqNullSafe(HALVED)).join(doubled.select(*batch).distinct(), batch, "left_anti")
        rows = others.unionByName(mended).unionByName(halved, allowMissingColumns=True)
        changes[name] = Change(rows.select(*layer.columns), revisions.replaced_hours(affected, "ingestion_ts"))
    if changes:
        revisions.revise(spark, lake.root, changes)


def replay_quarantine(
    spark: SparkSession, lake: Lakehouse, rule: Callable[[str], Column] = ops.parse_any_digits
) -> None:
    """Move the quarantined payloads that ``rule`` accepts to the raw layer, into the hour of their arrival.

    ``rule`` turns the payload column into a number, or NULL to leave the payload where it is. By default it also
    reads Arabic-Indic and full-width digits. Both layers switch over together, so no reader finds a row in both
    of them or in neither.
    """
    raw, quarantine = lake.raw(spark), lake.quarantine(spark)
    judged = quarantine.withColumn("number", rule("invalid_number"))
    hours = saved(judged.where("number is not null").select(*HOUR).distinct(), "replayed-hours")
    if hours.isEmpty():
        return
    judged = judged.join(hours, list(HOUR), "left_semi")
    rows = raw.join(hours, list(HOUR), "left_semi").unionByName(judged.where("number is not null").select(*raw.columns))
    left = judged.where("number is null").select(*quarantine.columns)
    until = revisions.replaced_hours(rows.select(*HOUR, "ingestion_ts").unionByName(judged.select(*HOUR, "ingestion_ts")), "ingestion_ts")
    revisions.revise(spark, lake.root, {"raw": Change(rows, until), "quarantine": Change(left, until)})


def rebuild_layers(spark: SparkSession, lake: Lakehouse, messages: DataFrame, offsets: DataFrame) -> None:
    """Make the raw and quarantine layers anew from the topic and the log of what each ingest batch took.

    Every record returns to the hour of the first batch that took it. The old rows stay readable until the new
    ones are complete; then these replace them in all hours, also in hours that turn out to be empty.
    """
    rebuilt = saved(ops.rebuilt_layers(messages, offsets).withColumn("ingestion_date", utc_date("ingestion_ts")), "rebuilt-layers")
    changes = {}
    for name, layer in (("raw", lake.raw(spark)), ("quarantine", lake.quarantine(spark))):
        own = rebuilt.where(F.col("accepted") == F.lit(name == "raw")).withColumns(
            {"stream_id": F.lit("rebuilt"), "batch_id": F.unix_micros("ingestion_ts")}
        )
        stamps = layer.select(*HOUR, "ingestion_ts").unionByName(rebuilt.select(*HOUR, "ingestion_ts"))
        changes[name] = Change(own.select(*layer.columns), revisions.replaced_hours(stamps, "ingestion_ts"))
    revisions.revise(spark, lake.root, changes)


def compact_layers(
    spark: SparkSession, lake: Lakehouse, before: str | date, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Merge the files of every hour dated before ``before`` into files near ``target_bytes``.

    ``before`` must be a day from which on no earlier batch can come or be replayed: these hours are closed for
    good, and readers no longer open their old files. Hours from that day on keep their files, and so do hours
    that have no more files than they need.
    """
    closed = F.col("ingestion_date") < F.lit(str(before)).cast("date")
    changes = {}
    for name, layer in (("raw", lake.raw(spark, files=True)), ("quarantine", lake.quarantine(spark, files=True))):
        layer = layer.where(closed)
        files = layer.groupBy(*HOUR, "file_name").agg(F.max("file_bytes").alias("file_bytes"))
        sizes = files.groupBy(*HOUR).agg(F.count("*").alias("files"), F.sum("file_bytes").alias("bytes"))
        sizes = sizes.withColumn("pieces", F.ceil(F.col("bytes") / target_bytes)).where("files > pieces")
        hours = saved(sizes.select(*HOUR, "pieces"), "hours-to-compact")
        if hours.isEmpty():
            continue
        run = F.floor(F.col("file_row") / RUN_ROWS)
        rows = layer.join(hours, list(HOUR)).withColumn("piece", F.pmod(F.xxhash64("file_name", run), F.col("pieces")))
        data = [c for c in layer.columns if c not in revisions.FILE_COLUMNS]
        changes[name] = Change(rows.select(*data, "piece"), hours.select(*HOUR, F.lit(None).cast("timestamp").alias("replaced_until")))
    if changes:
        revisions.revise(spark, lake.root, changes)
