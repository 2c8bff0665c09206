"""UTC calendar arithmetic on timestamps that does not depend on the session time zone.

Dates, hours and epoch-aligned buckets are computed from ``unix_micros``, so the same job gives the same
partitions whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp (NULL for NULL)."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def utc_hour_label(ts: Column | str) -> Column:
    """Two-digit UTC hour '00'-'23' of a timestamp (NULL for NULL)."""
    micros = F.unix_micros(_col(ts))
    in_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    hour = (in_day - F.pmod(in_day, F.lit(MICROS_PER_HOUR))) / MICROS_PER_HOUR
    return F.lpad(hour.cast("int").cast("string"), 2, "0")


def bucket_start(ts: Column | str, step_seconds: int | Column) -> Column:
    """Start of the epoch-aligned bucket [k*step, (k+1)*step) holding the timestamp."""
    micros = F.unix_micros(_col(ts))
    step = (F.lit(step_seconds) if isinstance(step_seconds, int) else step_seconds).cast("long")
    step_micros = step * MICROS_PER_SECOND
    return F.timestamp_micros(micros - F.pmod(micros, step_micros))


def pad_hour(hour: str | int) -> str:
    """Hour parameter given as '7', '07' or 7, as its two-digit label."""
    value = int(str(hour).strip())
    if not 0 <= value <= 23:
        raise ValueError(f"hour out of range: {hour!r}")
    return f"{value:02d}"


def utc_instant(value: str | datetime | date) -> datetime:
    """Parse 'YYYY-MM-DD[ HH:MM:SS]' (or a datetime/date) as a UTC instant."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    text = value.strip().replace("T", " ").removesuffix("Z").removesuffix(" UTC")
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def utc_day_range(day: str | date) -> tuple[datetime, datetime]:
    """[start, end) instants of a UTC calendar day, for filters that reach the Parquet scan."""
    start = utc_instant(day if isinstance(day, str) else date(day.year, day.month, day.day))
    start = start.replace(hour=0, minute=0, second=0, microsecond=0)
    return start, start + timedelta(days=1)
