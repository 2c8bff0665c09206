"""How the tokens of two vocabularies line up, from an inverted index of token pairs.

Two vocabularies cut the same text at different places. Where both cut, their last tokens end together: such a
pair is a link, and the tokens between two common cuts are a group. How often a pair is linked in the whole
corpus tells which token of one vocabulary stands for which of the other.

The corpus-wide figures come from an inverted index. For every pair it holds a bitmap of the documents that link
it, compressed by leaving out empty 64-bit words, with one plane for each binary digit of how often a document
does. The bits of all planes joined by OR are the pair's documents; the bits of each plane, weighted by its power
of two, are the links. Every task adds these up over its own documents first, so that even the most common pair
sends only a few numbers a task. The same bitmaps then tell which documents a pair's figures go back to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.llm.encoding import Encoder, vocabulary_path
from numflow.llm.packed import pack, run_starts, unpack
from numflow.llm.storage import documents, written

#: An index key: second token, first token, word of the bitmap, plane. A block of documents has one word for 64.
TOKEN_BITS, WORD_BITS, PLANE_BITS = 20, 4, 6
BLOCK_DOCS = 64 << WORD_BITS
#: Links after which a block of documents ends early.
BLOCK_LINKS = 1 << 20
#: Parts that pairs are dealt to by their second token, as a power of two.
PART_BITS = 5
PARTS = 1 << PART_BITS
#: Blocks whose documents get the figures of one part's pairs in one go.
LOT_BLOCKS = 256
#: Bitmap words that are spread to single bits at once.
SPREAD_WORDS = 1 << 16

_INDEX = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "part int, keys binary, words binary"
)
_FIGURES = "part int, pairs binary, links binary, docs binary"


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """One row ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` per row of ``docs``.

    Side A are the tokens of a blank and the text under the byte-level vocabulary, side B those of the text
    under the piece vocabulary, which adds the blank itself. ``n_best`` counts the links whose pair is the most
    frequent one in the corpus for its B token, equals included; ``count_sum`` adds up the corpus-wide counts of
    the document's links. The digest is of the groups as text, ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that either side's tokens do not spell out byte for byte, has no tokens:
    all numbers are 0 and the digest is ''. Rows with a repeated or null ``doc_id`` are returned as they occur,
    an empty table gives an empty result, and other columns are ignored. Texts may be of any length.
    """
    index = token_index(docs, byte_vocabulary, piece_vocabulary)
    figures = written(_pair_figures(index), "pair-figures")
    lots = -(-index.select("block").distinct().count() // LOT_BLOCKS) or 1
    lot = F.pmod(F.xxhash64("block"), F.lit(lots)).cast("int").alias("lot")
    postings = index.where("part is not null").select("part", lot, "block", "keys", "words").groupBy("part", "lot")
    copies = figures.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1)))).groupBy("part", "lot")
    returned = postings.cogroup(copies).applyInArrow(_return_figures, "block long, best binary, total binary")
    sums = returned.groupBy("block").applyInArrow(_add_figures, "block long, place int, n_best long, count_sum long")
    rows = index.where("part is null").join(written(sums, "document-figures"), ["block", "place"], "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")]
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *counts, "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table under a byte-level and a piece vocabulary."""
    return align_tokens(
        documents(spark, tables_dir), vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    )


def token_index(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """The written inverted index: a row per document, and rows with a ``part`` that hold the bitmaps of pairs."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return written(texts.mapInArrow(_Index(byte_vocabulary, piece_vocabulary), _INDEX), "token-index")


def token_pairs(index: DataFrame) -> DataFrame:
    """Each linked pair of ids with its corpus-wide figures: ``(a, b, links, docs)``."""
    return _pair_figures(index).mapInArrow(_list_pairs, "a int, b int, links long, docs long")


class _Tokens:
    """Both vocabularies: how they encode texts, and the bytes of each token."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str) -> None:
        self.a = Encoder(byte_vocabulary)
        self.a.tokenizer.encode_special_tokens = True
        self.a.special = []
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_vocabulary)
        byte_of = {letter: x for x, letter in self.a.first.letters.items()}
        entries = self.a.tokenizer.get_vocab()
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, token in entries.items():
            self.a_bytes[token] = bytes(byte_of.get(letter, 63) for letter in entry)
        pieces = range(self.b.get_piece_size())
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in ((k, self.b.id_to_piece(k)) for k in pieces)
        ]
        self.a_sizes = np.fromiter(map(len, self.a_bytes), dtype=np.int64)
        self.b_sizes = np.fromiter(map(len, self.b_bytes), dtype=np.int64)
        marked = (("%d,", "%d|", self.a_bytes), ("%d,", "%d;", self.b_bytes))
        self.written = [(form % k).encode() for inner, last, ids in marked for k in range(len(ids)) for form in (inner, last)]

    def align(self, text: str, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, str] | None:
        """Places of the tokens that end together, and the digest of the groups; None if the bytes differ."""
        raw = b" " + text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a.tolist())) != raw or b"".join(map(self.b_bytes.__getitem__, b.tolist())) != raw:
            return None
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        cut = np.zeros(len(raw) + 1, dtype=np.uint8)
        cut[a_ends] += 1
        cut[b_ends] += 1
        a_last, b_last = cut[a_ends] == 2, cut[b_ends] == 2
        a_at, b_at = np.flatnonzero(a_last), np.flatnonzero(b_last)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], b_at + 1])[a_group]] = 2 * a + a_last
        order[np.arange(len(b)) + (a_at + 1)[b_group]] = 2 * (len(self.a_bytes) + b) + b_last
        groups = b"".join(map(self.written.__getitem__, order.tolist()))
        return a_at, b_at, hashlib.sha256(groups[:-1]).hexdigest()


@lru_cache(maxsize=1)
def _tokens(byte_vocabulary: str, piece_vocabulary: str) -> _Tokens:
    """The worker's vocabularies, kept between tasks."""
    return _Tokens(byte_vocabulary, piece_vocabulary)


class _Index:
    """Rows of documents and, after each block of them, the bitmaps of the block's pairs."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str) -> None:
        self.paths = byte_vocabulary, piece_vocabulary

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(*self.paths)
        block = TaskContext.get().partitionId() << 32
        rows, places, pairs, links = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                place, row = len(rows), (doc_id, 0, 0, 0, 0, "")
                if text:
                    a = np.frombuffer(next(tokens.a.encode([" " + text])), dtype=np.uint32).astype(np.int64)
                    b = np.array(tokens.b.encode(text), dtype=np.int64)
                    found = tokens.align(text, a, b)
                    if found:
                        a_at, b_at, digest = found
                        row = (doc_id, len(a), len(b), len(b_at), len(b_at), digest)
                        pairs.append(_pair(a[a_at], b[b_at]))
                        places.append(np.full(len(b_at), place, dtype=np.uint64))
                        links += len(b_at)
                rows.append(row)
                if len(rows) == BLOCK_DOCS or links >= BLOCK_LINKS:
                    yield from self._block(block, rows, places, pairs)
                    rows, places, pairs, links, block = [], [], [], 0, block + 1
        if rows:
            yield from self._block(block, rows, places, pairs)

    def _block(self, block: int, rows: list[tuple], places: list[np.ndarray], pairs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        names = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
        yield _index_rows(len(rows), block=[block] * len(rows), place=range(len(rows)), **dict(zip(names, zip(*rows))))
        if pairs:
            keys, words = _bitmaps(np.concatenate(pairs), np.concatenate(places))
            parts = keys >> np.uint64(2 * TOKEN_BITS - PART_BITS + WORD_BITS + PLANE_BITS)
            bounds = np.searchsorted(parts, np.arange(PARTS + 1, dtype=np.uint64))
            spans = [(k, i, j) for k, (i, j) in enumerate(zip(bounds, bounds[1:])) if j > i]
            yield _index_rows(
                len(spans),
                block=[block] * len(spans),
                part=[k for k, _, _ in spans],
                keys=[pack(keys[i:j]) for _, i, j in spans],
                words=[words[i:j].tobytes() for _, i, j in spans],
            )


def _index_rows(count: int, **columns) -> pa.RecordBatch:
    """Rows of the index; columns that are not given are null."""
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in _INDEX.split(", "))])
    return pa.record_batch([pa.array(columns.get(f.name, [None] * count), f.type) for f in schema], schema=schema)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pairs of ids as single numbers that sort by part, then by B token."""
    dealt = b % PARTS << (TOKEN_BITS - PART_BITS) | b >> PART_BITS
    return (dealt << TOKEN_BITS | a).astype(np.uint64)


def _bitmaps(pairs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and non-empty words of the bitmaps of all pairs, from one entry per link."""
    entries = np.sort(pairs << np.uint64(WORD_BITS + 6) | places)
    starts = run_starts(entries)
    often = np.diff(starts, append=len(entries))
    entries = entries[starts]
    keys, bits = [], []
    for plane in range(int(often.max()).bit_length()):
        held = entries[often >> plane & 1 == 1]
        if len(held):
            cells = held >> np.uint64(6)
            first = run_starts(cells)
            keys.append(cells[first] << np.uint64(PLANE_BITS) | np.uint64(plane))
            bits.append(np.bitwise_or.reduceat(np.uint64(1) << (held & np.uint64(63)), first))
    key, word = np.concatenate(keys), np.concatenate(bits)
    order = np.argsort(key)
    return key[order], word[order]


def _pair_figures(index: DataFrame) -> DataFrame:
    """For each part: its pairs, how often each is linked, and in how many documents."""
    own = index.where("part is not null").select("part", "keys", "words").mapInArrow(_count_bits, _FIGURES)
    return own.repartition("part").mapInArrow(_merge_figures, _FIGURES)


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures of the task's own bitmaps."""

    def figures():
        for batch in batches:
            for part, keys, words in zip(*(batch.column(k).to_pylist() for k in range(3))):
                keys, words = unpack(keys), np.frombuffer(words, dtype=np.uint64)
                cells = keys >> np.uint64(PLANE_BITS)
                first = run_starts(cells)
                weighted = np.bitwise_count(words).astype(np.int64) << (keys & np.uint64((1 << PLANE_BITS) - 1)).astype(np.int64)
                holders = np.bitwise_count(np.bitwise_or.reduceat(words, first)).astype(np.int64)
                yield part, cells[first] >> np.uint64(WORD_BITS), np.add.reduceat(weighted, first), holders

    return _summed(figures())


def _merge_figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures of all tasks, added up one after the other."""
    return _summed(row for batch in batches for row in _read_figures(batch))


def _read_figures(table: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for part, pairs, links, docs in zip(*(table.column(name).to_pylist() for name in ("part", "pairs", "links", "docs"))):
        yield part, unpack(pairs), np.frombuffer(links, dtype=np.int64), np.frombuffer(docs, dtype=np.int64)


def _summed(figures: Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """One row per part. Parts are added up whenever what waits has outgrown the sum, so memory follows the pairs."""
    held: dict[int, list[tuple[np.ndarray, ...]]] = {}
    for part, *arrays in figures:
        waiting = held.setdefault(part, [])
        waiting.append(tuple(arrays))
        if sum(len(pairs) for pairs, _, _ in waiting[1:]) > len(waiting[0][0]) + BLOCK_LINKS // PARTS:
            held[part] = [_added(waiting)]
    for part, waiting in held.items():
        pairs, links, docs = _added(waiting)
        row = {"part": pa.array([part], pa.int32()), "pairs": pa.array([pack(pairs)], pa.binary())}
        yield pa.record_batch(row | {"links": pa.array([links.tobytes()], pa.binary()), "docs": pa.array([docs.tobytes()], pa.binary())})


def _added(figures: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, links, docs = (np.concatenate(arrays) for arrays in zip(*figures))
    order = np.argsort(pairs)
    first = run_starts(pairs[order])
    return pairs[order][first], np.add.reduceat(links[order], first), np.add.reduceat(docs[order], first)


def _list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, pairs, links, docs in _read_figures(batch):
            pairs = pairs.astype(np.int64)
            b = (pairs >> TOKEN_BITS) % (1 << TOKEN_BITS - PART_BITS) << PART_BITS | part
            columns = ((pairs % (1 << TOKEN_BITS)).astype(np.int32), b.astype(np.int32), links, docs)
            yield pa.record_batch([pa.array(x) for x in columns], names=["a", "b", "links", "docs"])


def _return_figures(postings: pa.Table, figures: pa.Table) -> pa.Table:
    """For each block, what one part's pairs add to its documents' figures."""
    blocks, bests, totals = [], [], []
    for _, pairs, links, _ in _read_figures(figures):
        first = run_starts(pairs >> np.uint64(TOKEN_BITS))
        best = links == np.repeat(np.maximum.reduceat(links, first), np.diff(first, append=len(pairs)))
        for block, keys, words in zip(*(postings.column(name).to_pylist() for name in ("block", "keys", "words"))):
            keys, words = unpack(keys), np.frombuffer(words, dtype=np.uint64)
            at = np.searchsorted(pairs, keys >> np.uint64(WORD_BITS + PLANE_BITS))
            times = np.int64(1) << (keys & np.uint64((1 << PLANE_BITS) - 1)).astype(np.int64)
            place = (keys >> np.uint64(PLANE_BITS) & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64) * 64
            sums = np.zeros((2, BLOCK_DOCS), dtype=np.int64)
            for k in range(0, len(words), SPREAD_WORDS):
                bits = np.unpackbits(words[k : k + SPREAD_WORDS].view(np.uint8), bitorder="little")
                held = np.flatnonzero(bits)
                row = (held >> 6) + k
                doc = place[row] + (held & 63)
                np.add.at(sums[0], doc, times[row] * best[at[row]])
                np.add.at(sums[1], doc, times[row] * links[at[row]])
            blocks.append(block)
            bests.append(sums[0].tobytes())
            totals.append(sums[1].tobytes())
    return pa.table({"block": pa.array(blocks, pa.int64()), "best": pa.array(bests, pa.binary()), "total": pa.array(totals, pa.binary())})


def _add_figures(table: pa.Table) -> pa.Table:
    """The documents of one block with the sums over all parts."""
    best, total = (sum(np.frombuffer(x, dtype=np.int64) for x in table.column(name).to_pylist()) for name in ("best", "total"))
    block = np.full(BLOCK_DOCS, table.column("block")[0].as_py(), dtype=np.int64)
    return pa.table({"block": block, "place": np.arange(BLOCK_DOCS, dtype=np.int32), "n_best": best, "count_sum": total})
