"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns a DataFrame that is written before the
next stage reads it, so a lost machine never costs more than the stage at hand. ``run`` applies all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.llm.encoding import vocabulary_path
from numflow.llm.exact_copies import name_copies
from numflow.llm.language import VOCABULARY, keep_identified
from numflow.llm.mixing import mix_sources
from numflow.llm.packing import pack_documents
from numflow.llm.shingle_join import link_similar
from numflow.llm.storage import documents, written


def identify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that are in some language."""
    return keep_identified(docs, vocabulary_path(VOCABULARY))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return _without(docs, name_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that agrees to 80 percent in its five-word shingles."""
    return _without(docs, link_similar(docs).where("doc_id != component_id"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share, in random order."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in the training sequences."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("language", identify),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the result is the last stage's."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), "stage")
    return STAGES[-1][1](spark, docs, tables_dir)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``."""
    ids = written(dropped.select(F.col("doc_id").alias("dropped_id")), "dropped")
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")
