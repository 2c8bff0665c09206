"""Groups of spelling variants: words that differ by one letter, tied to the form that most texts use.

Comparing all words with each other is out of the question, and looking up every possible edit of every word in
the vocabulary would shuffle hundreds of keys a word. So edits are tested first where the word is:

1. Count every word of the corpus.
2. Put the vocabulary into blocked Bloom filters, one per word length, and send these to all tasks.
3. Each task generates the edits of its words with array operations and tests them against the filters. Only
   edits that may exist leave the task; an exact join with the vocabulary removes the false ones.
4. Each word's near words give its more usual form, and following the forms gives the root.

Of two near words one is found from the other, never twice: the longer one by deleting a letter, or the one with
the smaller letter by replacing it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numflow.llm.storage import written
from numflow.llm.words import Powers, mix

#: Letters of a word: the Latin ones of ASCII and the block from U+00C0 to U+00FF.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint8)
#: Words that a task counts before it sends them on.
HELD_WORDS = 500_000
#: Filter bits for each word: about one edit in a thousand that does not exist passes.
WORD_BITS = 16
#: Most bytes of filters that tasks hold at once; a larger vocabulary is tested in several passes.
FILTER_BYTES = 1 << 26
#: Filters are built in pieces of this many 64-bit blocks (as a power of two).
PIECE_BLOCKS = 16

_codes = np.random.Generator(np.random.PCG64(7919)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_powers = Powers()


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row ``(word, form, root, n, n_near, form_n)`` per word of the corpus.

    Words are maximal runs of Latin letters (ASCII and U+00C0 to U+00FF) with A-Z lower-cased, of at least
    ``min_letters`` letters and with at least ``min_count`` occurrences, ``n``. ``n_near`` counts the words that
    differ by one inserted, deleted or replaced letter. ``form`` is the most frequent of them, the first in
    code-point order among equals, if it occurs at least ``ratio`` times as often as the word; else it is null,
    and so is its count ``form_n``. ``root`` is the last word that following the forms leads to.

    Null and empty texts have no words, an empty table gives an empty result, repeated rows count again, and
    columns other than ``text`` are ignored. Words may be of any length.
    """
    counted = docs.select(F.col("text").cast("string")).mapInArrow(_Words(min_letters), "word string, n long")
    totals = counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    vocabulary = written(totals, "vocabulary")

    near = written(_near_words(vocabulary), "near-words")
    both = near.unionByName(near.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    usual = (-F.col("best.rank") >= ratio * F.col("n")) & F.col("best").isNotNull()
    words = vocabulary.join(best, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n"),
    )
    words = written(words, "word-forms")
    roots = _roots(words.where("form is not null").select("word", F.col("form").alias("root")))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


class _Words:
    """Counts of the task's words."""

    def __init__(self, min_letters: int) -> None:
        self.pattern = f"[A-Za-z\xc0-\xff]{{{min_letters},}}"

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(self.pattern).findall, Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                if text:
                    counts.update(find(text.encode().lower().decode()))
                if len(counts) >= HELD_WORDS:
                    yield self._rows(counts)
                    counts = Counter()
        yield self._rows(counts)

    def _rows(self, counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """Each pair of words one edit apart, once: ``(word, n, near, near_n)``."""
    sizes = vocabulary.groupBy(F.char_length("word").alias("length")).count().collect()
    passes = -(-sum(row["count"] for row in sizes) * WORD_BITS // (8 * FILTER_BYTES)) or 1
    logs = {row["length"]: max(6, (row["count"] * WORD_BITS // (64 * passes)).bit_length()) for row in sizes}
    found = None
    for k in range(passes):
        share = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == k) if passes > 1 else vocabulary
        filters = vocabulary.sparkSession.sparkContext.broadcast(_filters(share, logs))
        edits = written(vocabulary.mapInArrow(_Edits(filters), "word string, n long, near string"), "edits")
        found = edits if found is None else found.unionByName(edits)
    found = found.distinct() if passes > 1 else found
    return found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def _matrices(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of equal length as the rows of a matrix: length, places among ``words``, letters."""
    raw = [word.encode("latin-1") for word in words]
    lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        yield length, places, np.frombuffer(b"".join(raw[k] for k in places), dtype=np.uint8).reshape(-1, length)


def _hashes(letters: np.ndarray) -> np.ndarray:
    """Hash of each row: the sum of its letters' codes, each times a power for its place."""
    total = np.zeros(len(letters), dtype=np.uint64)
    powers = _powers.upto(letters.shape[1])
    for place in range(letters.shape[1]):
        total += _codes[letters[:, place]] * powers[place]
    return total


def _cells(hashes: np.ndarray, log: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of a filter with ``2 ** log`` blocks that each hash falls into, and its four bits there."""
    mixed = mix(hashes)
    bits = np.zeros(mixed.shape, dtype=np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << (mixed >> np.uint64(6 * k) & np.uint64(63))
    return (mixed >> np.uint64(64 - log)).astype(np.int64), bits


def _filters(words: DataFrame, logs: dict[int, int]) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words of each length; together they take at most about FILTER_BYTES."""
    keys = words.select("word").mapInArrow(_Keys(logs), "length int, piece int, blocks binary, bits binary")
    pieces = keys.groupBy("length", "piece").applyInArrow(_piece(logs), "length int, piece int, blocks binary").toArrow()
    filters = {length: np.zeros(1 << log, dtype=np.uint64) for length, log in logs.items()}
    for length, piece, blocks in zip(*(pieces.column(k).to_pylist() for k in range(3))):
        blocks = np.frombuffer(blocks, dtype=np.uint64)
        filters[length][piece << PIECE_BLOCKS :][: len(blocks)] = blocks
    return filters


class _Keys:
    """Blocks and bits of the task's words, by the piece of the filter that they belong to."""

    def __init__(self, logs: dict[int, int]) -> None:
        self.logs = logs

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for length, _, letters in _matrices(batch.column("word").to_pylist()):
                blocks, bits = _cells(_hashes(letters), self.logs[length])
                for piece in np.unique(blocks >> PIECE_BLOCKS).tolist():
                    own = blocks >> PIECE_BLOCKS == piece
                    rows.append((length, piece, blocks[own].tobytes(), bits[own].tobytes()))
            types = {"length": pa.int32(), "piece": pa.int32(), "blocks": pa.binary(), "bits": pa.binary()}
            yield pa.record_batch([pa.array([row[k] for row in rows], t) for k, t in enumerate(types.values())], names=list(types))


def _piece(logs: dict[int, int]) -> Callable[[pa.Table], pa.Table]:
    """Joins the bits of one piece of a filter."""

    def join(table: pa.Table) -> pa.Table:
        size = 1 << min(PIECE_BLOCKS, logs[table.column("length")[0].as_py()])
        joined = np.zeros(size, dtype=np.uint64)
        for blocks, bits in zip(table.column("blocks").to_pylist(), table.column("bits").to_pylist()):
            np.bitwise_or.at(joined, np.frombuffer(blocks, dtype=np.int64) & (size - 1), np.frombuffer(bits, dtype=np.uint64))
        first = table.slice(0, 1)
        return pa.table({"length": first.column("length"), "piece": first.column("piece"), "blocks": pa.array([joined.tobytes()], pa.binary())})

    return join


class _Edits:
    """Edits of the task's words that the filters may hold."""

    def __init__(self, filters) -> None:
        self.filters = filters

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("n").to_numpy()
            words = batch.column("word").to_pylist()
            for _, places, letters in _matrices(words):
                for rows, edited in self._known(letters):
                    at = places[rows]
                    near = [row.tobytes().decode("latin-1") for row in edited]
                    yield pa.record_batch(
                        {
                            "word": pa.array([words[k] for k in at], pa.string()),
                            "n": pa.array(counts[at], pa.int64()),
                            "near": pa.array(near, pa.string()),
                        }
                    )

    def _known(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each place: rows with an edit there that passes its filter, and the edited letters."""
        length = letters.shape[1]
        powers = _powers.upto(length)
        whole, head = _hashes(letters), np.zeros(len(letters), dtype=np.uint64)
        tail = _hashes(letters[:, 1:])
        for place in range(length):
            letter = letters[:, place]
            code = _codes[letter]
            if length - 1 in self.filters.value:
                single = np.ones(len(letters), dtype=bool) if not place else letter != letters[:, place - 1]
                rows = np.flatnonzero(single & self._passes(head + tail, length - 1))
                if len(rows):
                    yield rows, np.delete(letters[rows], place, axis=1)
            swapped = (whole - code * powers[place])[:, None] + (_codes[LETTERS] * powers[place])[None, :]
            rows, picks = np.nonzero(self._passes(swapped, length) & (LETTERS[None, :] > letter[:, None]))
            if len(rows):
                edited = letters[rows]
                edited[:, place] = LETTERS[picks]
                yield rows, edited
            head = head + code * powers[place]
            if place + 1 < length:
                tail = tail - _codes[letters[:, place + 1]] * powers[place]

    def _passes(self, hashes: np.ndarray, length: int) -> np.ndarray:
        blocks, bits = _cells(hashes, len(self.filters.value[length]).bit_length() - 1)
        return self.filters.value[length][blocks] & bits == bits


def _roots(forms: DataFrame) -> DataFrame:
    """Where following the forms ends, for each word that has one.

    Counts grow at every step, so there are no circles, and each pass doubles the steps taken.
    """
    roots = written(forms, "word-roots")
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(after, "root", "left")
        if moved.where("next is not null").isEmpty():
            return roots
        roots = written(moved.select("word", F.coalesce("next", "root").alias("root")), "word-roots")
