"""Token ids of a corpus as compressed files in document order.

The files are Parquet tables of chunks. A chunk holds the ids of consecutive documents, coded in blocks by
``range_coder``, with the documents' ids and lengths, so every chunk can be read by itself. Chunks are numbered
in the order of ``doc_id``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from numflow.llm.encoding import encoder, vocabulary_path
from numflow.llm.range_coder import Chunk, decode_ids, encode_ids
from numflow.llm.storage import documents, written
from numflow.session import fresh_dir

#: Ids in a chunk; a longer document is a chunk of its own.
CHUNK_IDS = 1 << 20

CHUNKS = "chunk long, size long, doc_ids array<bigint>, lengths array<bigint>, checksums array<bigint>, blocks array<binary>"
_FIELDS = {
    "chunk": pa.int64(),
    "size": pa.int64(),
    "doc_ids": pa.list_(pa.int64()),
    "lengths": pa.list_(pa.int64()),
    "checksums": pa.list_(pa.int64()),
    "blocks": pa.list_(pa.binary()),
}


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = 1) -> None:
    """Encode every text, end it with ``end_id`` and write all ids in ascending ``doc_id`` order.

    A null or empty text is the end id alone. Rows without a ``doc_id`` come first, rows that repeat one stand
    next to each other, an empty table gives files without chunks, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_Write(vocabulary, end_id), CHUNKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` is the number of ids of all documents before this one, and ``ids_crc32`` the checksum of its ids
    as little-endian 32-bit integers. A damaged block fails the read.
    """
    chunks = spark.read.schema(CHUNKS).parquet(path)
    # A chunk's number begins with that of the task that wrote it, so tasks are put in order first, then their chunks.
    sizes = chunks.select("chunk", "size", F.shiftright("chunk", 32).alias("task"))
    tasks = sizes.groupBy("task").agg(F.sum("size").alias("total"))
    tasks = tasks.select("task", (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias("of_task"))
    in_task = F.sum("size").over(Window.partitionBy("task").orderBy("chunk")) - F.col("size")
    placed = sizes.withColumn("in_task", in_task).join(tasks, "task")
    starts = written(placed.select("chunk", (F.col("of_task") + F.col("in_task")).alias("before")), "chunk-starts")
    found = chunks.mapInArrow(_read, "chunk long, doc_id long, place long, n_tokens long, ids_crc32 long")
    return found.join(starts, "chunk").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table written as token files and read back."""
    path = fresh_dir(spark, "token-files")
    write_token_files(documents(spark, tables_dir), vocabulary_path("word_bpe_49k.json"), path)
    return read_token_files(spark, path)


class _Write:
    """The task's documents as coded chunks."""

    def __init__(self, vocabulary: str, end_id: int) -> None:
        self.vocabulary, self.end = vocabulary, end_id.to_bytes(4, "little")

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, doc_ids, held, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            texts = encoder(self.vocabulary).encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts):
                doc_ids.append(doc_id)
                held.append(ids + self.end)
                size += len(held[-1]) // 4
                if size >= CHUNK_IDS:
                    yield self._chunk(number, doc_ids, held)
                    number, doc_ids, held, size = number + 1, [], [], 0
        if held:
            yield self._chunk(number, doc_ids, held)

    def _chunk(self, number: int, doc_ids: list[int | None], held: list[bytes]) -> pa.RecordBatch:
        chunk = encode_ids(np.frombuffer(b"".join(held), dtype="<u4"))
        row = (number, chunk.size, doc_ids, [len(x) // 4 for x in held], chunk.checksums, chunk.codes)
        return pa.record_batch([pa.array([x], kind) for x, kind in zip(row, _FIELDS.values())], names=list(_FIELDS))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = {name: batch.column(name)[k].as_py() for name in _FIELDS}
            ids = decode_ids(Chunk(row["size"], row["checksums"], row["blocks"])).astype("<u4").tobytes()
            lengths = np.array(row["lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.record_batch(
                {
                    "chunk": pa.array([row["chunk"]] * len(sums), pa.int64()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "place": pa.array(ends - lengths),
                    "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )
