"""Exact duplicates by deterministic naming of text blocks.

White space is normalised and every text cut into blocks of a fixed size. Blocks are sorted and equal ones get
the same integer name. Then the names of neighbouring blocks are named as pairs, and pairs of pairs, until each
text has a single name. Two texts have the same final name only if they are equal, so no hash can collide.

Each task first merges the equal texts and blocks that it holds, so a text with any number of copies reaches
the shuffle once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.llm.storage import documents, written

BLOCK_BYTES = 8192
#: Text that a task holds while it merges equal texts and blocks.
MERGE_BYTES = 32 << 20

_PLACE = pa.struct(
    [("text_key", pa.int64()), ("position", pa.int32()), ("blocks", pa.int32()), ("sha256", pa.binary()), ("members", pa.list_(pa.int64()))]
)
_PLACE_SQL = "text_key: bigint, position: int, blocks: int, sha256: binary, members: array<bigint>"
_BLANK = b" \t\n\x0b\x0c\r"


def normalise(text: str | None) -> bytes:
    """UTF-8 text with every run of white space (space, tab to carriage return) as one space; null is empty."""
    raw = (text or "").encode()
    words = b" ".join(raw.split())
    if not words:
        return b" " if raw else b""
    return b" " * (raw[0] in _BLANK) + words + b" " * (raw[-1] in _BLANK)


def name_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row ``(doc_id, keep_id, group_size, kept, text_sha256)`` per row of ``docs``.

    Texts are equal if they are identical after white space is normalised; null counts as empty. Of equal
    texts the row with the smallest ``doc_id`` is kept, and ``keep_id`` names it. If the row that stays is
    repeated with its ``doc_id``, all its repetitions are marked as kept. A null ``doc_id`` is never the
    smallest: such rows are kept only if their whole group has none. An empty table gives an empty result.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = texts.mapInArrow(_Blocks(block_bytes), f"block binary, places array<struct<{_PLACE_SQL}>>")
    named = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_name_sorted, f"name long, {_PLACE_SQL}")
    named = written(named, "block-names")
    owners = named.where("position = 0").select("text_key", "sha256", "members")

    names = _fold(named.select("text_key", "position", "blocks", "name"))
    least = owners.select("text_key", F.array_min("members").alias("least"), F.size("members").cast("long").alias("copies"))
    names = written(names.join(least, "text_key"), "text-names")
    groups = written(
        names.groupBy("level", "name").agg(F.min("least").alias("keep_id"), F.sum("copies").alias("group_size")), "text-groups"
    )
    found = names.join(groups, ["level", "name"]).select("text_key", "keep_id", "group_size")
    rows = owners.join(found, "text_key").withColumn("doc_id", F.explode("members"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return rows.select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates in the documents table."""
    return name_copies(documents(spark, tables_dir))


def _fold(names: DataFrame) -> DataFrame:
    """Name neighbouring names as pairs until every text has one: ``(text_key, level, name)``."""
    done, level = [], 0
    while True:
        done.append(names.where("blocks = 1").select("text_key", F.lit(level).alias("level"), "name"))
        names = names.where("blocks > 1")
        if names.isEmpty():
            break
        side = F.col("position") % 2
        pairs = names.groupBy("text_key", F.expr("position div 2").cast("int").alias("position"), F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"))
        pairs = written(
            pairs.agg(F.max(F.when(side == 0, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right")),
            "name-pairs",
        )
        distinct = pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
        distinct = written(distinct.withColumn("name", F.monotonically_increasing_id()), "pair-names")
        names = written(pairs.join(distinct, ["left", "right"]).select("text_key", "position", "blocks", "name"), "folded-names")
        level += 1
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole


class _Blocks:
    """The distinct blocks of this task's distinct texts, each with the places where it stands."""

    def __init__(self, block_bytes: int) -> None:
        self.block_bytes = block_bytes

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[bytes, list[int | None]] = {}
        held, key = 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                clean = normalise(text.as_py())
                members = texts.setdefault(clean, [])
                held += 8 if members else len(clean) + 8
                members.append(doc_id)
                if held >= MERGE_BYTES:
                    yield self._emit(texts, key)
                    key += len(texts)
                    texts, held = {}, 0
        if texts:
            yield self._emit(texts, key)

    def _emit(self, texts: dict[bytes, list[int | None]], key: int) -> pa.RecordBatch:
        places: dict[bytes, list[tuple]] = {}
        for text_key, (text, members) in enumerate(texts.items(), key):
            count = max(1, -(-len(text) // self.block_bytes))
            for position in range(count):
                block = text[position * self.block_bytes : (position + 1) * self.block_bytes]
                first = (hashlib.sha256(text).digest(), members) if position == 0 else (None, None)
                places.setdefault(block, []).append((text_key, position, count, *first))
        names = [field.name for field in _PLACE]
        rows = [[dict(zip(names, x)) for x in found] for found in places.values()]
        return pa.record_batch({"block": pa.array(places, pa.binary()), "places": pa.array(rows, pa.list_(_PLACE))})


def _name_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct blocks of a sorted partition and list their places under these names."""
    name, last = (TaskContext.get().partitionId() << 33) - 1, None
    for batch in batches:
        names = []
        for block in batch.column("block"):
            block = block.as_py()
            name, last = name + (block != last), block
            names.append(name)
        places = batch.column("places")
        counts = places.value_lengths().to_pylist()
        repeated = [n for n, count in zip(names, counts) for _ in range(count)]
        flat = places.flatten()
        yield pa.record_batch([pa.array(repeated, pa.int64()), *flat.flatten()], names=["name", *(f.name for f in _PLACE)])
