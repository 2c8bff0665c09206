"""Jaccard self-join of documents on word shingles, as a blocked sparse matrix product.

The documents are rows and the shingles columns of a sparse 0/1 matrix. Two documents link when their rows
overlap enough: ``100 * overlap >= percent * union``. The product of the matrix with its transpose holds
all overlaps, but only cells that can reach the threshold are computed:

1. Count in how many documents each shingle occurs, over the whole corpus.
2. A linked pair shares one of the rarest ``n - ceil(t n) + 1`` shingles of each side, so only these columns
   select candidates. Each such column sends its documents to the block of its smallest document.
3. Each block multiplies its rows with array operations, skips pairs whose sizes alone rule out a link, and
   reports only enough links to connect what it found. In a large block, all sets are first compared with one
   of them: those linked to it need no comparison with each other. The rest is cut into pairs of sub-blocks.
4. Connected components of the links give every document the smallest document it can reach.

Equal shingle sets are one row of the matrix, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.llm.components import connected_components
from numflow.llm.packed import by_part, pack, range_bounds, run_starts, unpack
from numflow.llm.storage import documents, shuffle_partitions, written
from numflow.llm.words import distinct_per_row, mix, ngram_hashes, text_slices, word_hashes

#: The most frequent shingles, whose counts every task knows when it orders a document's shingles by rarity.
#: The order decides only how many candidates arise: any order finds all links.
KNOWN_FREQUENT = 1 << 18
#: Shingles in fewer documents than this count as equally rare.
FREQUENT_FROM = 8
#: Bits that tell shingles of one document from those of several, by a part of their hash; 2^27 are 16 MB.
SHARED_BITS = 27
SLICE_BITS = 20
#: Documents and shingles in a sub-block of the product; a task needs the shingles of two of them in memory.
BLOCK_DOCS = 256
BLOCK_SHINGLES = 1 << 19
#: Keys that a task gathers before it sends them on.
FLUSH_KEYS = 1 << 20


def link_similar(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id)`` per document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own included. Documents
    with fewer words than a shingle have their whole word sequence as the only one. A null, empty or blank
    text has no shingles and no links. Rows that repeat a ``doc_id`` are returned as often as they occur; a
    row with a null ``doc_id`` joins no other's links; it has a component only if a row with an id has equal shingles.
    An empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = spark.sparkContext.broadcast(_known_shingles(texts, shingle_words))
    ranges = 4 * shuffle_partitions(spark)

    sets = written(texts.mapInArrow(_Sets(shingle_words), "doc_id long, n_shingles long, set_id long"), "shingle-sets")
    columns = texts.select("text").mapInArrow(_RareColumns(shingle_words, percent, known, ranges), "part int, keys binary, sets binary")
    blocks = written(columns.repartition("part").sortWithinPartitions("part").mapInArrow(_blocks, "block long, set_id long").distinct(), "shingle-blocks")

    rows = _candidate_rows(texts, sets, blocks, shingle_words)
    links = _products(blocks, rows, percent)
    roots = written(connected_components(links), "shingle-components")

    owners = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    owners = owners.join(roots.withColumnRenamed("id", "set_id"), "set_id", "left")
    owners = written(owners.select("set_id", "least", F.coalesce("root", "set_id").alias("root")), "set-owners")
    least = owners.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = written(owners.join(least, "root").select("set_id", "component_id"), "set-classes")
    return sets.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies in the documents table: four-word shingles that agree to 85 percent."""
    return link_similar(documents(spark, tables_dir), shingle_words=4, percent=85)


def _rows_of(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of the batch: first row, number of rows, and the distinct shingles with their rows."""
    for first, raw, offsets in text_slices(batch.column("text")):
        hashes, rows = distinct_per_row(*ngram_hashes(*word_hashes(raw, offsets), n))
        yield first, len(offsets) - 1, hashes, rows


def _set_ids(hashes: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and identity of each row's shingle set; the identity does not depend on the order."""
    sizes = np.bincount(rows, minlength=count)
    total = np.zeros(count, dtype=np.uint64)
    has = np.flatnonzero(sizes)
    if len(has):
        total[has] = np.add.reduceat(mix(hashes), np.searchsorted(rows, has))
    return sizes, mix(total + sizes.astype(np.uint64)).view(np.int64)


class _Sets:
    """Size and identity of each document's shingle set."""

    def __init__(self, n: int) -> None:
        self.n = n

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count, hashes, rows in _rows_of(batch, self.n):
                sizes, ids = _set_ids(hashes, rows, count)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(first, count),
                        "n_shingles": pa.array(sizes, pa.int64()),
                        "set_id": pa.array(ids, pa.int64(), mask=sizes == 0),
                    }
                )


class _Counts:
    """Blocks of the task's shingles with the number of its documents that hold each."""

    def __init__(self, n: int, ranges: int) -> None:
        self.n, self.ranges = n, ranges

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, _, hashes, _ in _rows_of(batch, self.n):
                held.append(hashes)
                if sum(map(len, held)) >= FLUSH_KEYS:
                    yield self._block(held)
                    held = []
        if held:
            yield self._block(held)

    def _block(self, held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        bounds = range_bounds(keys, self.ranges)
        spans = [(k, a, b) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
        return pa.record_batch(
            {
                "part": pa.array([k for k, _, _ in spans], pa.int32()),
                "keys": pa.array([pack(keys[a:b]) for _, a, b in spans], pa.binary()),
                "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for _, a, b in spans], pa.binary()),
            }
        )


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of the shingles that reach FREQUENT_FROM, and marks of all that several documents hold."""
    for keys, counts in by_part(batches):
        key = np.concatenate([unpack(x) for x in keys])
        count = np.frombuffer(b"".join(counts), dtype=np.uint32).astype(np.int64)
        order = np.argsort(key)
        starts = run_starts(key[order])
        total = np.add.reduceat(count[order], starts)
        key, often = key[order][starts], total >= FREQUENT_FROM
        yield _totals(key[often].view(np.int64), total[often], [None] * int(often.sum()))
        marks = np.unique(key[total > 1] & np.uint64((1 << SHARED_BITS) - 1)).astype(np.uint32)
        slices = np.split(marks, np.searchsorted(marks, np.arange(1, 1 << (SHARED_BITS - SLICE_BITS)) << SLICE_BITS))
        yield _totals(np.arange(len(slices)), np.zeros(len(slices), dtype=np.int64), [x.tobytes() for x in slices])


def _totals(shingles: np.ndarray, docs: np.ndarray, marks: list[bytes | None]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(shingles, pa.int64()), pa.array(docs, pa.int64()), pa.array(marks, pa.binary())], names=["shingle", "docs", "marks"])


def _join_marks(table: pa.Table) -> pa.Table:
    """One slice of the bits from all tasks' marks."""
    bits = np.zeros(1 << SLICE_BITS, dtype=bool)
    for marks in table.column("marks"):
        bits[np.frombuffer(marks.as_py(), dtype=np.uint32) & np.uint32((1 << SLICE_BITS) - 1)] = True
    return pa.table({"shingle": table.column("shingle")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


def _known_shingles(texts: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What tasks know about how common shingles are, in a size that does not grow with the corpus.

    These are the KNOWN_FREQUENT most frequent shingles, sorted, in how many documents each occurs, and the
    bits of shingles that more than one document holds.
    """
    ranges = 4 * shuffle_partitions(texts.sparkSession)
    blocks = texts.select("text").mapInArrow(_Counts(n, ranges), "part int, keys binary, counts binary")
    totals = written(blocks.repartition("part").sortWithinPartitions("part").mapInArrow(_add_counts, "shingle long, docs long, marks binary"), "shingle-totals")
    top = totals.where("marks is null").select("shingle", "docs").orderBy(F.desc("docs"), "shingle").limit(KNOWN_FREQUENT).toArrow()
    keys = top.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    slices = totals.where("marks is not null").groupBy("shingle").applyInArrow(_join_marks, "shingle long, bits binary").toArrow()
    bits = np.zeros((1 << (SHARED_BITS - SLICE_BITS), 1 << (SLICE_BITS - 3)), dtype=np.uint8)
    for place, some in zip(slices.column("shingle").to_pylist(), slices.column("bits").to_pylist()):
        bits[place] = np.frombuffer(some, dtype=np.uint8)
    return keys[order], top.column("docs").to_numpy()[order], bits.ravel()


class _RareColumns:
    """Blocks of (shingle, set) entries for the rarest shingles of each set, which every link must share."""

    def __init__(self, n: int, percent: int, known, ranges: int) -> None:
        self.n, self.percent, self.known, self.ranges = n, percent, known, ranges

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, docs, bits = self.known.value
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, count, hashes, rows in _rows_of(batch, self.n):
                if not len(hashes):
                    continue
                sizes, ids = _set_ids(hashes, rows, count)
                mark = hashes & np.uint64((1 << SHARED_BITS) - 1)
                often = (bits[mark >> np.uint64(3)] >> (mark & np.uint64(7)).astype(np.uint8) & 1).astype(np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
                    often = np.where(frequent[at] == hashes, docs[at], often)
                order = np.lexsort((hashes, often, rows))
                needed = -(-self.percent * sizes // 100)
                place = np.arange(len(rows)) - np.searchsorted(rows, rows)
                rare = order[place <= (sizes - needed)[rows]]
                held.append((hashes[rare], ids[rows[rare]].view(np.uint64)))
                if sum(len(x) for x, _ in held) >= FLUSH_KEYS:
                    yield self._block(held)
                    held = []
        if held:
            yield self._block(held)

    def _block(self, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, sets = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((sets, keys))
        keys, sets = keys[order], sets[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
        keys, sets = keys[new], sets[new]
        bounds = range_bounds(keys, self.ranges)
        spans = [(k, a, b) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
        return pa.record_batch(
            {
                "part": pa.array([k for k, _, _ in spans], pa.int32()),
                "keys": pa.array([pack(keys[a:b]) for _, a, b in spans], pa.binary()),
                "sets": pa.array([sets[a:b].tobytes() for _, a, b in spans], pa.binary()),
            }
        )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every shingle that several sets share, these sets, assigned to the block of the smallest of them."""
    for keys, sets in by_part(batches):
        key, member = np.concatenate([unpack(x) for x in keys]), np.frombuffer(b"".join(sets), dtype=np.int64)
        order = np.lexsort((member, key))
        key, member = key[order], member[order]
        starts = run_starts(key)
        spans = np.diff(starts, append=len(key))
        smallest = np.repeat(member[starts], spans)
        shared = np.repeat(member[starts + spans - 1] != member[starts], spans)
        pairs = np.unique(np.stack([smallest[shared], member[shared]], axis=1), axis=0)
        yield pa.record_batch({"block": pa.array(pairs[:, 0]), "set_id": pa.array(pairs[:, 1])})


def _candidate_rows(texts: DataFrame, sets: DataFrame, blocks: DataFrame, n: int) -> DataFrame:
    """The matrix rows, as sorted shingles, of the sets that occur in a block."""
    wanted = written(blocks.select("set_id").distinct(), "shingle-wanted")
    holders = sets.join(wanted, "set_id", "left_semi").where("doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    holders = written(holders, "shingle-holders")
    rows = texts.join(holders.select("doc_id"), "doc_id", "left_semi").select("text")
    return written(rows.mapInArrow(_Rows(n), "set_id long, shingles binary"), "shingle-rows")


class _Rows:
    """Each document's sorted distinct shingles."""

    def __init__(self, n: int) -> None:
        self.n = n

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, count, hashes, rows in _rows_of(batch, self.n):
                sizes, ids = _set_ids(hashes, rows, count)
                bounds = np.searchsorted(rows, np.arange(count + 1))
                full = np.flatnonzero(sizes)
                yield pa.record_batch(
                    {
                        "set_id": pa.array(ids[full], pa.int64()),
                        "shingles": pa.array([hashes[bounds[k] : bounds[k + 1]].tobytes() for k in full], pa.binary()),
                    }
                )


def _products(blocks: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between sets that connect all sets of a block that are linked within it."""
    sizes = blocks.join(rows.select("set_id", (F.octet_length("shingles") / 8).alias("size")), "set_id")
    cuts = written(sizes.groupBy("block").agg(_cuts(F.lit(True)).alias("cuts")), "shingle-cuts")
    place = F.pmod(F.xxhash64("set_id"), F.col("cuts")).cast("int")
    placed = written(blocks.join(cuts, "block").withColumn("own", place), "shingle-places")

    # Every sub-block of a large block gets a copy of the block's smallest set, which names the block.
    firsts = cuts.where("cuts > 1").join(rows, F.col("block") == F.col("set_id"))
    firsts = firsts.select("block", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("own"), F.col("shingles").alias("first"))
    members = placed.where("cuts > 1").join(rows, "set_id").join(firsts, ["block", "own"])
    compared = members.select("block", "set_id", "shingles", "first").mapInArrow(_Near(percent), "block long, set_id long, size long, near boolean")
    compared = written(compared, "shingle-compared")
    shares = compared.groupBy("block").agg(_cuts(~F.col("near")).alias("far_cuts"), _cuts(F.col("near")).alias("near_cuts"))

    # Sets that are not linked to the first one meet each other and all that are.
    far, near = F.col("far_cuts"), F.col("near_cuts")
    hashed = F.xxhash64("set_id")
    own = F.when(F.col("near"), far + F.pmod(hashed, near)).otherwise(F.pmod(hashed, far)).cast("int")
    partners = F.sequence(F.lit(0), F.when(F.col("near"), far).otherwise(far + near) - 1)
    large = compared.join(shares.where("far_cuts > 0"), "block").select("block", "set_id", own.alias("own"), F.explode(partners).alias("other"))
    small = placed.where("cuts = 1").select("block", "set_id", "own", F.col("own").alias("other"))
    pairs = small.unionByName(large).select("block", "set_id", "own", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("col"))
    links = pairs.join(rows, "set_id").groupBy("block", "row", "col").applyInArrow(_product(percent), "a long, b long")
    return links.unionByName(compared.where("near").select(F.col("block").alias("a"), F.col("set_id").alias("b")))


def _cuts(wanted: Column) -> Column:
    """How many sub-blocks the wanted sets of a block need, by their number and by their shingles."""
    shares = F.count_if(wanted) / F.lit(BLOCK_DOCS), F.coalesce(F.sum(F.when(wanted, F.col("size"))), F.lit(0)) / F.lit(BLOCK_SHINGLES)
    return F.ceil(F.greatest(*shares)).cast("int")


class _Near:
    """Whether each set is linked to the first one of its block."""

    def __init__(self, percent: int) -> None:
        self.percent = percent

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, near = [], []
            for blobs in zip(batch.column("shingles"), batch.column("first")):
                one, first = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in blobs)
                at = np.minimum(np.searchsorted(first, one), len(first) - 1)
                overlap = int((first[at] == one).sum())
                sizes.append(len(one))
                near.append(100 * overlap >= self.percent * (len(one) + len(first) - overlap))
            yield pa.record_batch([batch.column("block"), batch.column("set_id"), pa.array(sizes, pa.int64()), pa.array(near, pa.bool_())], names=["block", "set_id", "size", "near"])


def _product(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links within one sub-block, or between two, from the overlaps of their matrix rows."""

    def links(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(x, dtype=np.uint64) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in rows], dtype=np.int64)
        order = np.argsort(sizes, kind="stable")
        rows, sizes = [rows[k] for k in order], sizes[order]
        ids, own = table.column("set_id").to_numpy()[order], table.column("own").to_numpy()[order]
        within = table.column("row")[0].as_py() == table.column("col")[0].as_py()
        shingles, column = np.unique(np.concatenate(rows), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        group = np.arange(len(rows))
        found = []
        marks = np.zeros(len(shingles), dtype=np.int32)
        for k in range(len(rows) - 1):
            last = int(np.searchsorted(sizes, 100 * sizes[k] // percent, side="right"))
            if last <= k + 1:
                continue
            marks[column[bounds[k] : bounds[k + 1]]] = 1
            overlap = np.add.reduceat(marks[column[bounds[k + 1] : bounds[last]]], bounds[k + 1 : last] - bounds[k + 1])
            marks[column[bounds[k] : bounds[k + 1]]] = 0
            linked = 100 * overlap >= percent * (sizes[k] + sizes[k + 1 : last] - overlap)
            if not within:
                linked &= own[k + 1 : last] != own[k]
            for m in np.flatnonzero(linked) + k + 1:
                if group[m] != group[k]:
                    found.append((ids[k], ids[m]))
                    group[group == group[m]] = group[k]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return links
