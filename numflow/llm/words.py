"""Words of many texts at once: hashes of words and of word n-grams, computed on whole Arrow columns.

A word is a run of bytes outside space, tab, newline, vertical tab, form feed and carriage return; A-Z
count as a-z. A null text has no words. Hashes have 64 bits: among a billion different keys the chance
that any two collide is about one in forty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, which bounds the memory of the byte-wise arrays.
SLICE_BYTES = 1 << 21

_random = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODES = _random.integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES[_BLANK] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ORDER_CODES = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Powers:
    """Powers of one odd number modulo 2^64, extended when a longer word needs them."""

    def __init__(self) -> None:
        self.table = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if n > len(self.table):
            factors = np.full(max(n, 2 * len(self.table), 1024), _STEP, dtype=np.uint64)
            factors[0] = 1
            self.table = np.multiply.accumulate(factors)
        return self.table


_powers = Powers()


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column's UTF-8 bytes, some rows at a time: first row, bytes, and row boundaries within the bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, in order, and the boundaries of the rows within these words."""
    if not len(raw):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~_BLANK[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < len(raw)]
    first[row_starts] = inside[row_starts]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), bounds
    spans = np.diff(starts, append=len(raw))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, spans)
    codes = _BYTE_CODES[raw[starts[0] :]] * _powers.upto(int(spans.max()))[place]
    return mix(np.add.reduceat(codes, starts - starts[0])), bounds


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every n-gram; a row of fewer words, but at least one, has its whole sequence as one."""
    counts = np.diff(bounds)
    rows = np.repeat(np.arange(len(counts)), counts)
    size = max(len(words) - n + 1, 0)
    total = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        total += words[k : k + size] * _ORDER_CODES[k]
    whole = rows[:size] == rows[n - 1 : n - 1 + size]
    hashes, owners = mix(total[whole] + np.uint64(n)), rows[:size][whole]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        ends = np.zeros(len(short), dtype=np.uint64)
        for k in range(n - 1):
            has = counts[short] > k
            ends[has] += words[bounds[short[has]] + k] * _ORDER_CODES[k]
        hashes = np.concatenate([hashes, mix(ends + counts[short].astype(np.uint64))])
        owners = np.concatenate([owners, short])
    return hashes, owners


def distinct_per_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, hash) pairs, ordered by row and hash."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]
