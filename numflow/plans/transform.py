"""The hourly spelling job and its backfill: raw hour slices to the silver layer.

A run takes one ingestion hour of the raw layer, spells every number, stamps one transformation time for
the whole run and appends to silver, each file sorted by number. Silver is partitioned by
transformation day and every row keeps its source date and hour, so a backfill appends all hours in one
distributed write (no shuffle: each task spells and writes what it read) and a failed hour can be re-run
alone with ``transform_hour``. Nothing is de-duplicated by value: equal numbers are legitimate, and
running an hour twice appends it twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from numflow.operators.layers import hour_slice, stamp_transformation, with_ingestion_date, with_spelling
from numflow.sources.writers import append_silver

#: Hours that a backfill by the hour appends at the same time.
HOURS_AT_ONCE = 8

def run_time_or_now(run_time: str | datetime | None) -> str | datetime:
    """The run's single transformation time: the caller's, or the start of this run."""
    return run_time if run_time is not None else datetime.now(timezone.utc)


def spelled(raw: DataFrame, run_time: str | datetime) -> DataFrame:
    """Every raw row spelled and stamped, keeping the source date and hour."""
    rows = with_ingestion_date(raw).select("number", "ingestion_date", "ingestion_hour")
    return stamp_transformation(with_spelling(rows), run_time)


def transform_hour(
    raw: DataFrame, silver_path: str, day: str, hour: str | int, run_time: str | datetime | None = None
) -> datetime | str:
    """Append the spelled rows of one ingestion hour to silver; returns the run's transformation time."""
    stamp = run_time_or_now(run_time)
    append_silver(spelled(hour_slice(raw, day, hour), stamp), silver_path)
    return stamp


def backfill(
    raw: DataFrame,
    silver_path: str,
    run_time: str | datetime | None = None,
    per_hour: bool = False,
) -> datetime | str:
    """Spell every hour present in the raw layer; rows keep their source hour.

    By default one distributed write covers all hours. With ``per_hour`` each ingestion hour is its own
    append, ``HOURS_AT_ONCE`` of them at a time: a failure leaves all other hours committed, and the failed
    hour is re-run alone with ``transform_hour``. The first hour goes ahead of the others and makes the folder of
    the transformation day: of two appends that both find it missing, one would move its own into the other's. The list of hours is read to the driver; its length is the
    span in hours, not the data volume.
    """
    stamp = run_time_or_now(run_time)
    if not per_hour:
        append_silver(spelled(raw, stamp), silver_path)
        return stamp
    hours = (
        with_ingestion_date(raw)
        .select("ingestion_date", "ingestion_hour")
        .where(F.col("ingestion_date").isNotNull() & F.col("ingestion_hour").isNotNull())
        .distinct()
        .orderBy("ingestion_date", "ingestion_hour")
        .collect()
    )
    rows = stamp_transformation(with_spelling(with_ingestion_date(raw)), stamp)

    def append(writer: int, row: Row) -> None:
        append_silver(hour_slice(rows, row["ingestion_date"], row["ingestion_hour"]), silver_path, writer)

    with ThreadPoolExecutor(HOURS_AT_ONCE) as pool:
        runs = [pool.submit(append, writer, row) for writer, row in enumerate(hours[:1], 1)]
        wait(runs)
        runs += [pool.submit(append, writer, row) for writer, row in enumerate(hours[1:], 2)]
    for run in runs:
        run.result()
    return stamp
