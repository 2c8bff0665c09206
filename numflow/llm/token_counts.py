"""Token counts from a cache keyed by content and vocabulary.

Counting tokens is far dearer than hashing text. Every text is looked up by the digests of its content and of
the vocabulary file; only distinct texts that were never counted under this vocabulary are encoded, and their
counts are appended to the cache for later runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.llm.encoding import encoder, vocabulary_path
from numflow.llm.storage import documents, written
from numflow.session import fresh_dir

CACHE = "vocabulary binary, content binary, n_tokens long"
CONTEXT_TOKENS = 1024


def count_tokens(docs: DataFrame, vocabulary: str, cache_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """One row ``(doc_id, n_bytes, n_tokens, over_limit)`` per row of ``docs``, without special tokens.

    ``cache_path`` is a folder on shared storage that runs append to; it need not exist yet. Counts that two
    runs appended at the same time agree, and are read once. A null text counts as empty: no bytes, no
    tokens. Rows with a repeated or null ``doc_id`` are returned as they occur, an empty table gives no rows,
    and other columns are ignored.
    """
    version = hashlib.sha256(Path(vocabulary).read_bytes()).digest()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text")).withColumn("content", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    stored = _stored(docs.sparkSession, cache_path, version)
    misses = texts.select("content", "text")
    if stored is not None:
        misses = misses.join(stored.select("content"), "content", "left_anti")
    misses = misses.dropDuplicates(["content"])
    counted = misses.mapInArrow(_Counter(vocabulary), "content binary, n_tokens long")
    counted.select(F.lit(version).alias("vocabulary"), "content", "n_tokens").write.mode("append").parquet(cache_path)

    keys = written(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content"), "text-digests")
    # Only counts of the present texts are grouped, however much the cache has grown.
    needed = _stored(docs.sparkSession, cache_path, version).join(keys.select("content"), "content", "left_semi")
    counts = written(needed.groupBy("content").agg(F.max("n_tokens").alias("n_tokens")), "token-counts")
    return keys.join(counts, "content").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the documents table, with a cache of its own."""
    return count_tokens(documents(spark, tables_dir), vocabulary_path("byte_bpe_50k.json"), fresh_dir(spark, "token-cache"))


def _stored(spark: SparkSession, cache_path: str, version: bytes) -> DataFrame | None:
    """The cache's counts for one vocabulary, or None if there is no cache yet."""
    try:
        cache = spark.read.schema(CACHE).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return cache.where(F.col("vocabulary") == F.lit(version)).select("content", "n_tokens")


class _Counter:
    """Number of token ids of each text."""

    def __init__(self, vocabulary: str) -> None:
        self.vocabulary = vocabulary

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [len(ids) // 4 for ids in encoder(self.vocabulary).encode(batch.column("text").to_pylist())]
            yield pa.record_batch({"content": batch.column("content"), "n_tokens": pa.array(counts, pa.int64())})
