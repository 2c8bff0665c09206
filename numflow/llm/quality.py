"""Quality rules whose thresholds follow the data.

A fixed cutoff for, say, the share of symbols is wrong for most sources. Here every language and source gets
its own thresholds from quantile sketches of its documents. Sketches merge: the language's merged sketch tells what
to expect of a group before its own documents do, and counts for less the more of them there are. A measure fails a
document only far outside what is usual in its group. Everything is column expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.llm.storage import documents, written

#: Fewest words of an acceptable document, and the largest percentage of its words in repeated windows.
LEAST_WORDS = 50
MOST_REPEATED = 50
#: The limits of a group with this many documents lie halfway between its own and those of its language.
EXPECTED_WEIGHT = 50
#: A document fails when a measure exceeds the group's upper quartile by more than this many times the group's
#: spread: the distance from there to the lower quartile or to the highest tenth, whichever is larger.
FENCE = 3.0
#: What more than this share of a group's documents reach is usual there, however far from the others it lies.
RARE = 0.03
#: The judged measures, each with a small distance that is allowed even where all documents of a group agree.
MEASURES = {"symbol_share": 0.01, "duplicate_line_share": 0.05, "repeated_share": 0.05, "word_length": 0.25}


def measure_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_lines, n_repeat_words)`` per row.

    Words stand between white space (space, tab to carriage return). ``n_repeat_words`` counts the words in
    three-word windows that occur twice or more in the text; windows are compared by 64-bit hashes. A null
    text counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), text.alias("text"))
    rows = rows.select(
        "doc_id",
        "lang",
        "source",
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
    )
    size = F.size("words")
    hashes = F.transform(
        F.sequence(F.lit(0), size - 3), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    )
    rows = rows.select(
        "doc_id",
        "lang",
        "source",
        size.cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.when(size < 3, F.array().cast("array<bigint>")).otherwise(hashes).alias("windows"),
    )
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    unique = F.size(F.array_distinct("windows")) == F.size("windows")
    rows = rows.withColumn("sorted", F.when(~unique, placed)).drop("windows")
    twice = F.filter(
        "sorted",
        lambda x, k: F.coalesce(F.get("sorted", k - 1)["hash"] == x["hash"], F.lit(False))
        | F.coalesce(F.get("sorted", k + 1)["hash"] == x["hash"], F.lit(False)),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["words"] + F.least(F.lit(3), i - s["last"])).alias("words"), i.alias("last")),
        lambda s: s["words"],
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("sorted")


def group_thresholds(measured: DataFrame) -> DataFrame:
    """The largest acceptable value of each measure per ``lang`` and ``source``, from quantile sketches.

    Documents that fail the fixed rules do not count as usual; a group of such documents alone has no row.
    """
    sketches = measured.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("documents"), *[F.kll_sketch_agg_double(name).alias(name) for name in MEASURES]
    )
    sketches = written(sketches, "quality-sketches")
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in MEASURES])
    merged = merged.withColumnRenamed("lang", "language")
    both = sketches.join(merged, F.col("lang").eqNullSafe(F.col("language")))
    limits = []
    own_weight = F.col("documents") / (F.col("documents") + EXPECTED_WEIGHT)
    for name, least in MEASURES.items():
        own, expected = (_limit(F.col(sketch), least) for sketch in (name, f"all_{name}"))
        limits.append((own * own_weight + expected * (1 - own_weight)).alias(f"most_{name}"))
    return both.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits)


def _limit(sketch: Column, least: float) -> Column:
    """The largest usual value by a group's sketch, at least ``least`` above its upper quartile."""
    lower, upper, high, rare = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.75, 0.9, 1 - RARE))
    return F.greatest(upper + F.greatest(F.lit(least), FENCE * F.greatest(upper - lower, high - upper)), rare)


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its counts and verdict.

    The columns are ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than LEAST_WORDS words, or more than MOST_REPEATED percent of
    them in repeated windows) and ``kept``, which also asks that no measure is far outside its group's usual
    range. There, one repeated line and one repeated window, as chance brings to short texts, do not count. Null languages and sources are groups of their own. Repeated rows are returned as they occur, an
    empty table gives no rows, and other columns are ignored.
    """
    lines, words, chars = (F.greatest(F.col(x), F.lit(1)) for x in ("n_lines", "n_words", "word_chars"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = measure_texts(docs).withColumns(
        {
            "base_failed": failed,
            "symbol_share": F.col("n_symbols") / chars,
            "duplicate_line_share": F.greatest(F.col("n_dup_lines") - 1, F.lit(0)) / lines,
            "repeated_share": F.greatest(F.col("n_repeat_words") - 6, F.lit(0)) / words,
            "word_length": F.col("word_chars") / words,
        }
    )
    measured = written(measured, "quality-measures")
    limits = written(group_thresholds(measured), "quality-thresholds")
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    usual = F.lit(True)
    for name in MEASURES:
        usual = usual & (F.col(name) <= F.col(f"most_{name}"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return joined.select(*counts, "base_failed", (~F.col("base_failed") & usual).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts for the documents table."""
    return judge_quality(documents(spark, tables_dir))
