"""Mixing sources to target weights by Poisson replication.

Every source gets a repetition rate: its target share of the mixture over its actual share. Each document is
then repeated a Poisson-distributed number of times with that mean, possibly none. The number follows from a
hash of seed and ``doc_id`` by inverting the distribution, so a rerun or a lost executor draws the same copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.llm.storage import documents, written

#: Sources are weighted by their size to this power: 1 keeps the corpus as it is, 0 makes all sources equal.
FLATTEN = 0.5
#: Counts with a higher mean are sums of independent draws with at most this mean each.
DRAW_MEAN = 8.0


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = FLATTEN) -> DataFrame:
    """Mean repetitions per source, ``(source, documents, characters, rate)``, at an unchanged total size.

    ``weights`` gives the sources' shares of the mixture's characters; sources that it leaves out get none.
    Without it, shares follow ``characters ** flatten``. A null source is a source of its own.
    """
    sizes = docs.select(F.col("source").cast("string").alias("source"), (F.length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"))
    sizes = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("characters"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("characters", F.lit(flatten)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        given = given.withColumnRenamed("source", "named")
        sizes = sizes.join(given, sizes["source"].eqNullSafe(given["named"]), "left").drop("named").na.fill({"weight": 0.0})
    sizes = written(sizes, "source-sizes")
    total = sizes.agg(F.sum("characters").alias("all"), F.sum("weight").alias("whole"))
    rate = F.when(F.col("whole") > 0, F.col("weight") / F.col("whole") * F.col("all") / F.col("characters")).otherwise(0.0)
    return sizes.join(F.broadcast(total)).select("source", "documents", "characters", rate.alias("rate"))


def copy_count(rate: Column, seed: int, doc_id: Column) -> Column:
    """How often a document is repeated: Poisson-distributed with mean ``rate``, however high that is."""

    def uniform(*key: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, *key), 11) / F.lit(float(1 << 53))

    draws = F.greatest(F.ceil(rate / DRAW_MEAN), F.lit(1)).cast("int")
    first = poisson_count(rate / draws, uniform())
    total = F.aggregate(F.sequence(F.lit(2), draws), first, lambda total, k: total + poisson_count(rate / draws, uniform(k)))
    return F.when(draws > 1, total).otherwise(first)


def poisson_count(rate: Column, uniform: Column) -> Column:
    """The Poisson-distributed number, with mean ``rate`` up to DRAW_MEAN, that belongs to ``uniform`` in [0, 1)."""
    last = int(DRAW_MEAN + 12 * math.sqrt(DRAW_MEAN) + 12)
    term = below = F.exp(-rate)
    count = F.lit(0)
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(last)),
        F.struct(term.alias("term"), below.alias("below"), count.alias("count")),
        lambda s, k: F.struct(
            (s["term"] * rate / k).alias("term"),
            (s["below"] + s["term"] * rate / k).alias("below"),
            F.when(uniform >= s["below"], k).otherwise(s["count"]).alias("count"),
        ),
        lambda s: s["count"],
    )
    return steps


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 17, flatten: float = FLATTEN) -> DataFrame:
    """``docs`` with each row repeated to bring its source to its target weight, in a global random order.

    The result has the columns of ``docs``. A document's number of copies depends on ``seed``, its ``doc_id``
    and its source's rate; rows that repeat a ``doc_id`` get the same number each, and a null ``doc_id``
    draws like any other value. Null and empty texts take part with size one. Columns other than ``doc_id``,
    ``text`` and ``source`` are carried along under any name. An empty table stays empty.
    """
    rates = written(source_rates(docs, weights, flatten), "source-rates").select(F.struct(F.col("source").alias("s"), "rate").alias("r"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("source").cast("string").alias("s"))
    drawn = rows.join(rates, F.col("s").eqNullSafe(F.col("r.s")))
    copies = drawn.select("row", copy_count(F.col("r.rate"), seed, F.col("row.doc_id")).alias("copies")).where("copies > 0")
    copies = copies.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    dealt = copies.withColumn("deal", F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy")).repartition("deal")
    return dealt.sortWithinPartitions(F.xxhash64(F.lit(seed + 2), "deal")).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table with its sources flattened to the square root of their sizes."""
    return mix_sources(documents(spark, tables_dir))
