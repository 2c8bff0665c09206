"""Operators that find and mend what went wrong in the stored layers: missed or doubled spelling runs, doubled
ingest batches, payloads rejected by mistake, and the lag of ingestion behind the producers.

All comparisons are counts per value, combined where the rows are, so a value, batch or hour that holds a large
share of all rows never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from numflow.functions.clock import utc_hour_label
from numflow.functions.payload import decode_payload, parse_number
from numflow.operators.layers import with_ingestion_date

HOUR = ("ingestion_date", "ingestion_hour")
#: Copies of one value that a single task writes out.
COPIES_PER_TASK = 100_000


def silver_coverage(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Per ingestion day and hour: raw rows, silver rows spelled from that hour, spelling runs, and the state.

    ``state`` is 'missed' without silver rows, else 'partial', 'complete' or 'excess' by comparing the counts.
    Equal counts do not prove equal numbers: ``hours_out_of_step`` does. Silver is counted by run first, so the
    runs need no distinct count over rows.
    """
    raw_hours = with_ingestion_date(raw).groupBy(*HOUR).agg(F.count("*").alias("raw_rows"))
    runs = silver.groupBy(*HOUR, "transformation_ts").agg(F.count("*").alias("silver_rows"))
    silver_hours = runs.groupBy(*HOUR).agg(F.sum("silver_rows").alias("silver_rows"), F.count("*").alias("runs"))
    both = raw_hours.unionByName(silver_hours, allowMissingColumns=True).groupBy(*HOUR)
    counted = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("raw_rows", "silver_rows", "runs")])
    have, want = F.col("silver_rows"), F.col("raw_rows")
    state = F.when(have == 0, "missed").when(have < want, "partial").when(have == want, "complete").otherwise("excess")
    return counted.withColumn("state", state)


def hours_out_of_step(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Hours with raw rows whose numbers, repeats counted, differ from the silver rows spelled from them."""
    sides = with_ingestion_date(raw).select(*HOUR, "number", F.lit(1).alias("raw"), F.lit(0).alias("silver")).unionByName(
        silver.select(*HOUR, "number", F.lit(0).alias("raw"), F.lit(1).alias("silver"))
    )
    per_number = sides.groupBy(*HOUR, "number").agg(F.sum("raw").alias("raw"), F.sum("silver").alias("silver"))
    hours = per_number.groupBy(*HOUR).agg(F.sum("raw").alias("raw"), F.max(F.col("raw") != F.col("silver")).alias("differ"))
    return hours.where("raw > 0 and differ").select(*HOUR)


def batch_values(rows: DataFrame, value: str) -> DataFrame:
    """Each batch's distinct values with their copies, and whether the whole batch was written twice.

    A batch is what shares an ingestion stamp and hour. A retry writes all of it again, so every one of its values
    then occurs an even number of times. Null is a value too, and texts are compared byte by byte.
    """
    batch = ["ingestion_ts", "ingestion_hour"]
    values = rows.groupBy(*batch, value).agg(F.count("*").alias("copies"))
    doubled = values.groupBy(*batch).agg(F.min(F.col("copies") % 2 == 0).alias("doubled"))
    mine, other = [F.col(f"v.{c}") for c in batch], [F.col(f"d.{c}") for c in batch]
    same = mine[0].eqNullSafe(other[0]) & mine[1].eqNullSafe(other[1])
    return values.alias("v").join(doubled.alias("d"), same).select("v.*", "d.doubled")


def without_retries(rows: DataFrame, value: str) -> DataFrame:
    """The rows ``(value, ingestion_ts, ingestion_hour)`` with each batch that was written twice halved.

    Rows are made from the counts. A value with very many copies is dealt to several tasks.
    """
    kept = F.when(F.col("doubled"), F.col("copies") / 2).otherwise(F.col("copies")).cast("long")
    counted = batch_values(rows, value).select(value, "ingestion_ts", "ingestion_hour", kept.alias("copies"))
    return repeated(counted, "copies")


def repeated(counted: DataFrame, copies: str, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Each row as often as its column ``copies`` says, which is dropped."""
    lots = F.sequence(F.lit(0).cast("long"), F.floor((F.col(copies) - 1) / per_task))
    dealt = counted.withColumn("lot", F.explode(lots))
    size = F.least(F.lit(per_task).cast("long"), F.col(copies) - F.col("lot") * per_task)
    spread = dealt.withColumn("size", size).repartition(*[c for c in dealt.columns if c != copies])
    return spread.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size")))).drop("lot", "size", "copy", copies)


def western_digits(text: Column | str) -> Column:
    """Arabic-Indic (U+0660 to U+0669) and full-width digits (U+FF10 to U+FF19) as 0 to 9."""
    digits = "".join(chr(first + k) for first in (0x0660, 0xFF10) for k in range(10))
    return F.translate(F.col(text) if isinstance(text, str) else text, digits, "0123456789" * 2)


def parse_any_digits(text: Column | str) -> Column:
    """The ingest rule, applied after ``western_digits``."""
    return parse_number(western_digits(text))


def batch_ranges(offsets: DataFrame) -> tuple[DataFrame, int]:
    """The ingest log's ranges cut into blocks of offsets, and the blocks' size.

    A block is about as long as the average range, so there are at most about twice as many pieces as ranges,
    and a block meets few of them, whether a batch took ten records or a backlog of days.
    """
    ranges = offsets.dropDuplicates(["batch_id", "topic", "partition"]).where("end_offset > start_offset")
    length = F.col("end_offset") - F.col("start_offset")
    size = max(1, int(ranges.agg(F.coalesce(F.avg(length), F.lit(1))).first()[0]))
    blocks = F.sequence(F.floor(F.col("start_offset") / size), F.floor((F.col("end_offset") - 1) / size))
    return ranges.withColumn("block", F.explode(blocks)), size


def in_batches(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Every record with the log row of each batch that took it; records that no batch took are left out."""
    ranges, size = batch_ranges(offsets)
    placed = messages.withColumn("block", F.floor(F.col("offset") / size))
    inside = (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))
    taken = ranges.select("topic", "partition", "block", "start_offset", "end_offset", "batch_id", "batch_ts")
    return placed.join(taken, ["topic", "partition", "block"]).where(inside).drop("block", "start_offset", "end_offset")


def ingest_delay(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per batch: its records, and the smallest, middle and largest delay of their producer times in seconds.

    The middle one of ``n`` is the ``ceil(n/2)``-th smallest, exactly. It is found in two steps, so that no task
    orders a batch: counts per whole second tell in which second it lies, and only that second's delays are
    counted one by one.
    """
    batch = ["batch_id", "batch_ts"]
    delay = F.unix_micros("batch_ts") - F.unix_micros("timestamp")
    delays = in_batches(messages, offsets).select(*batch, delay.alias("delay"))
    seconds = delays.groupBy(*batch, F.floor(F.col("delay") / 1_000_000).alias("second")).agg(
        F.count("*").alias("n"), F.min("delay").alias("least"), F.max("delay").alias("most")
    )
    totals = seconds.groupBy(*batch).agg(F.sum("n").alias("records"), F.min("least").alias("least"), F.max("most").alias("most"))
    middle = totals.select(*batch, F.ceil(F.col("records") / 2).alias("rank"))
    second = _at_rank(seconds.join(middle, batch), batch, "second")
    close = delays.withColumn("second", F.floor(F.col("delay") / 1_000_000)).join(second, [*batch, "second"])
    median = _at_rank(close.groupBy(*batch, "rank", "delay").agg(F.count("*").alias("n")), batch, "delay")
    known = totals.join(median.select(*batch, F.col("delay").alias("median")), batch)
    in_seconds = {"min_delay": "least", "median_delay": "median", "max_delay": "most"}
    return offsets.select(*batch).distinct().join(known, batch, "left").select(
        *batch,
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        *[(F.col(c) / 1_000_000).alias(name) for name, c in in_seconds.items()],
    )


def _at_rank(counted: DataFrame, batch: list[str], value: str) -> DataFrame:
    """Of each batch's values with counts ``n``, the one that holds the row's ``rank``; the rank within it stays."""
    upto = F.sum("n").over(Window.partitionBy(*batch).orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    placed = counted.select(*batch, value, "rank", "n", upto.alias("upto"))
    hit = (F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank"))
    return placed.where(hit).select(*batch, value, (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))


def rebuilt_layers(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Every record that a batch took, once, as the row that ingestion should have stored.

    Columns: ``number`` (null if rejected), ``invalid_number`` (the payload if rejected), ``accepted``,
    ``ingestion_ts`` and ``ingestion_hour`` of the first batch that took it, and its place in the topic.
    """
    place = ["topic", "partition", "offset"]
    once = in_batches(messages, offsets).groupBy(*place).agg(F.min(F.struct("batch_ts", "value")).alias("first"))
    typed = once.select(*place, F.col("first.batch_ts").alias("ingestion_ts"), decode_payload("first.value").alias("text"))
    number = parse_number("text")
    return typed.withColumn("number", number).select(
        "number",
        F.when(F.col("number").isNull(), F.col("text")).alias("invalid_number"),
        F.col("number").isNotNull().alias("accepted"),
        "ingestion_ts",
        utc_hour_label("ingestion_ts").alias("ingestion_hour"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
