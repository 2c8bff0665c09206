"""Best-fit packing of documents into sequences of a fixed number of tokens.

Lengths are small integers, so documents and gaps are range-sorted by counting: the table of document pieces
holds each piece's rank among those of its length, and the gaps are runs of equally filled sequences. Packing
then goes through synchronous steps from the longest pieces to the shortest. In each step all pieces of one
length look for the smallest gap that takes them; their ranks decide which of them gets which gap; the gaps
shrink, and the next step follows. New sequences open only when no gap is left. The runs number a few per
length, whatever the corpus holds, and every piece finds its place from its length and rank alone.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from numflow.llm.encoding import encoder, vocabulary_path
from numflow.llm.storage import documents, written

SEQUENCE_TOKENS = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, place long"


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each document's tokens go: one row per piece.

    The columns are ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``sequence_id`` and ``offset`` within the
    sequence. Sequences have no holes. Every document ends with ``end_id``; a null or empty text is that
    token alone. Only documents over ``capacity`` tokens are cut, so that all pieces but the first are full.
    Rows that repeat a ``doc_id``, or have none, are packed like any other. An empty table gives no rows, and
    other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = written(texts.mapInArrow(_Pieces(vocabulary, end_id, capacity), PIECES), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("task")) - F.col("pieces")
    counts = written(counts.withColumn("before", before), "piece-counts")
    lengths = {r["length"]: r["total"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("total")).collect()}
    runs = docs.sparkSession.sparkContext.broadcast(plan_runs(lengths, capacity))
    ranked = pieces.join(counts.drop("pieces"), ["length", "task"])
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long"
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(_Places(runs), f"{fields}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, tables_dir), vocabulary_path("byte_bpe_50k.json"))


class _Pieces:
    """Documents as token pieces, numbered within this task among the pieces of their length."""

    def __init__(self, vocabulary: str, end_id: int, capacity: int) -> None:
        self.vocabulary, self.end, self.capacity = vocabulary, end_id.to_bytes(4, "little"), capacity

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(self.capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(self.vocabulary).encode(batch.column("text").to_pylist())):
                ids += self.end
                total = len(ids) // 4
                edges = [0, *range(total % self.capacity or self.capacity, total + 1, self.capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop]), task, int(seen[stop - start])))
                    seen[stop - start] += 1
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                names = ("doc_id", "piece", "start", "length", "ids_crc32", "task", "place")
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)


def plan_runs(lengths: dict[int, int], capacity: int) -> np.ndarray:
    """Best fit for ``lengths`` (pieces by length), as runs of sequences that get the same pieces.

    Each row is (length, first rank, first sequence, pieces in each sequence, offset of the first of them);
    a run takes the ranks up to the next row's first rank. Rows are sorted by length and rank.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: list[tuple[int, int, int]] = []  # free tokens, first sequence, sequences; sorted
    opened = 0
    for length in sorted(lengths, reverse=True):
        left, rank = lengths[length], 0
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                each = capacity // length
                need = -(-left // each)
                insort(gaps, (capacity, opened, need))
                opened += need
                continue
            free, first, count = gaps.pop(at)
            each = free // length
            full = min(count, left // each)
            runs.append((length, rank, first, each, capacity - free))
            taken = full * each
            if full and free - each * length:
                insort(gaps, (free - each * length, first, full))
            if full < count:
                rest = left - taken
                taken += rest
                if rest:
                    insort(gaps, (free - rest * length, first + full, 1))
                if full + bool(rest) < count:
                    insort(gaps, (free, first + full + bool(rest), count - full - bool(rest)))
            left -= taken
            rank += taken
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


class _Places:
    """Sequence and offset of each piece from its length and rank."""

    def __init__(self, runs) -> None:
        self.runs = runs

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = self.runs.value
        edges = np.searchsorted(runs[:, 0], np.arange(runs[:, 0].max() + 2)) if len(runs) else np.zeros(1, dtype=np.int64)
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), dtype=np.int64), np.zeros(len(rank), dtype=np.int64)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(rows):
                    own = runs[edges[length[rows[0]]] : edges[length[rows[0]] + 1]]
                    run = own[np.searchsorted(own[:, 1], rank[rows], side="right") - 1]
                    nth = rank[rows] - run[:, 1]
                    sequence[rows] = run[:, 2] + nth // run[:, 3]
                    offset[rows] = run[:, 4] + nth % run[:, 3] * run[:, 0]
            kept = batch.drop_columns(["rank"])
            yield pa.record_batch([*kept.columns, pa.array(sequence), pa.array(offset)], names=[*kept.schema.names, "sequence_id", "offset"])
