"""Range coder for token ids with mixed predictions of orders 0 to 2.

Ids are cut into blocks of BLOCK_IDS, each coded by itself: what it knows starts empty, its ids have a checksum, and
it can be read without any other block. Within a block three predictors share the probability of the next id. Order
2 bets on the id that last followed the previous two, order 1 on the one that last followed the previous one, and
order 0 spreads its share over the ids of the block so far by how often each came, with a part left for an id that
is new. The shares follow how often the bets came true lately. A block calls its ids by number, in the order in
which they first occur; only a new id is written out. All blocks of a chunk advance together, one id each per step,
so each step is a few array operations.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 2048

#: Numbers of ids are counted in groups, so that a sum over many of them has two short parts.
_GROUP = 32
_GROUPS = BLOCK_IDS // _GROUP
#: Row k is what an id in group k, or at place k of its group, adds to the counts below each edge.
_GROUP_COUNTS, _PLACE_COUNTS = (np.triu(np.ones((n, n + 1), dtype=np.int16), 1) for n in (_GROUPS, _GROUP))
_SHARES = 16
_TOP, _LOW_RANGE = np.uint64(1 << 48), np.uint64(1 << 40)
_WORD, _HIGH_WORD = np.uint64(16), np.uint64(48)
_NONE = -1


@dataclass
class Chunk:
    """Coded ids: their number, and each block's checksum and code."""

    size: int
    checksums: list[int]
    codes: list[bytes]


class _Mixture:
    """The predictions of all blocks at one step, and how they learn from the ids that came."""

    def __init__(self, blocks: int) -> None:
        self.rows = np.arange(blocks)
        self.next1 = np.full((blocks, BLOCK_IDS), _NONE, dtype=np.int16)
        self.next2 = np.full((blocks, BLOCK_IDS), _NONE, dtype=np.int16)
        self.last1, self.last2 = np.zeros(blocks, dtype=np.int64), np.zeros(blocks, dtype=np.int64)
        self.hits1, self.hits2 = np.full(blocks, 64), np.full(blocks, 128)
        self.known = np.zeros(blocks, dtype=np.int64)
        self.seen = 0
        # How many ids came so far whose number is below each group, and below each place within its group.
        self.below_group = np.zeros((blocks, _GROUPS + 1), dtype=np.int16)
        self.below_place = np.zeros((blocks * _GROUPS, _GROUP + 1), dtype=np.int16)

    def shrink(self, blocks: int) -> None:
        """Go on with the first ``blocks`` blocks; the others have ended."""
        for name in ("rows", "last1", "last2", "hits1", "hits2", "known", "below_group"):
            setattr(self, name, getattr(self, name)[:blocks])

    def bet(self) -> np.ndarray:
        """Set the numbers that orders 2 and 1 bet on and the width of every share; returns the total width."""
        self.context2 = (self.last1 * 40503 + self.last2 * 30011 >> 4) % BLOCK_IDS
        self.bet1, self.bet2 = self.next1[self.rows, self.last1], self.next2[self.rows, self.context2]
        # Order 0 has one part for every id that came, and one for something new per different id.
        parts = self.seen + np.maximum(self.known, 1)
        self.width2 = np.where(self.bet2 != _NONE, 1 + (self.hits2 * 9 >> 10), 0) * parts
        self.width1 = np.where((self.bet1 != _NONE) & (self.bet1 != self.bet2), 1 + (self.hits1 * 4 >> 10), 0) * parts
        self.edge = self.width2 + self.width1
        self.rest = _SHARES - self.edge // parts
        return _SHARES * parts

    def interval(self, now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each block's number ``now``; the number after the known ones stands for a new id."""
        group, place = np.divmod(np.minimum(now, BLOCK_IDS - 1), _GROUP)
        counts = self.rows * _GROUPS + group
        below = self.below_place[counts, place]
        count = self.below_place[counts, place + 1] - below
        new = now == self.known
        start = np.where(new, self.seen, self.below_group[self.rows, group] + below.astype(np.int64))
        width = np.where(new, np.maximum(self.known, 1), count)
        first, second = (self.bet2 == now) & (self.width2 > 0), (self.bet1 == now) & (self.width1 > 0)
        start = np.where(first, 0, np.where(second, self.width2, self.edge + start * self.rest))
        return start, np.where(first, self.width2, np.where(second, self.width1, width * self.rest))

    def number_at(self, at: np.ndarray) -> np.ndarray:
        """The number whose interval holds the place ``at``."""
        place = np.maximum(at - self.edge, 0) // self.rest
        # Counts never fall, so the first edge above the place ends its group. A place past them all is a new id.
        group = np.maximum((self.below_group > place.astype(np.int16)[:, None]).argmax(axis=1) - 1, 0)
        left = (place - self.below_group[self.rows, group]).astype(np.int16)
        inner = (self.below_place.take(self.rows * _GROUPS + group, axis=0) > left[:, None]).argmax(axis=1) - 1
        number = np.where(place >= self.seen, self.known, group * _GROUP + inner)
        return np.where(at < self.width2, self.bet2, np.where(at < self.edge, self.bet1, number))

    def learn(self, now: np.ndarray) -> None:
        self.hits2 += np.where(self.bet2 != _NONE, ((self.bet2 == now) * 1023 - self.hits2) >> 3, 0)
        self.hits1 += np.where(self.bet1 != _NONE, ((self.bet1 == now) * 1023 - self.hits1) >> 3, 0)
        self.next1[self.rows, self.last1] = now
        self.next2[self.rows, self.context2] = now
        group, place = np.divmod(now, _GROUP)
        self.below_group += _GROUP_COUNTS.take(group, axis=0)
        self.below_place[self.rows * _GROUPS + group] += _PLACE_COUNTS.take(place, axis=0)
        self.known += now == self.known
        self.seen += 1
        self.last1, self.last2 = now, self.last1


class _Ranges:
    """The range of every block, which each coded choice narrows, and the 16-bit words that it has settled."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.ends = np.zeros(len(words), dtype=np.int64)
        self.low = np.zeros(len(words), dtype=np.uint64)
        self.span = np.full(len(words), np.iinfo(np.uint64).max, dtype=np.uint64)

    def narrow(self, rows: np.ndarray, start: np.ndarray, width: np.ndarray, total: np.ndarray) -> None:
        """Narrow the ranges of ``rows`` to ``width`` of ``total`` parts from ``start`` on."""
        span = self.span[rows] // total.astype(np.uint64)
        low = self.low[rows] + span * start.astype(np.uint64)
        span *= width.astype(np.uint64)
        while True:
            same = (low ^ (low + span)) < _TOP
            small = ~same & (span < _LOW_RANGE)
            # A small range that straddles a boundary is cut there.
            span[small] = (~low[small] + np.uint64(1)) & (_LOW_RANGE - np.uint64(1))
            full = np.flatnonzero(same | small)
            if not len(full):
                break
            self.shift(rows[full], low[full])
            low[full] <<= _WORD
            span[full] <<= _WORD
        self.low[rows], self.span[rows] = low, span

    def shift(self, rows: np.ndarray, low: np.ndarray) -> None:
        self.words[rows, self.ends[rows]] = low >> _HIGH_WORD
        self.ends[rows] += 1


class _StoredRanges(_Ranges):
    """The same ranges while reading: settled words make room for the next ones of the code."""

    def __init__(self, words: np.ndarray) -> None:
        super().__init__(words)
        self.value = np.zeros(len(words), dtype=np.uint64)
        for _ in range(4):
            self.shift(np.arange(len(words)), self.low)

    def shift(self, rows: np.ndarray, low: np.ndarray) -> None:
        self.value[rows] = self.value[rows] << _WORD | self.words[rows, np.minimum(self.ends[rows], self.words.shape[1] - 1)]
        self.ends[rows] += 1

    def place(self, rows: np.ndarray, total: np.ndarray) -> np.ndarray:
        """In which of ``total`` parts of the range the code lies."""
        part = self.span[rows] // total.astype(np.uint64)
        return np.minimum((self.value[rows] - self.low[rows]) // part, total.astype(np.uint64) - np.uint64(1)).astype(np.int64)


def _steps(size: int) -> list[int]:
    """How many blocks have an id at each step. Only the last block may be short."""
    full, rest = divmod(size, BLOCK_IDS)
    return [full + (k < rest) for k in range(BLOCK_IDS if full else rest)]


def _numbers(ids: np.ndarray) -> np.ndarray:
    """The ids of a block as numbers in the order in which they first occur."""
    _, first, member = np.unique(ids, return_index=True, return_inverse=True)
    numbers = np.empty(len(first), dtype=np.int64)
    numbers[np.argsort(first)] = np.arange(len(first))
    return numbers[member]


def encode_ids(ids: np.ndarray) -> Chunk:
    """Code ids below 2^31."""
    ids = np.ascontiguousarray(ids, dtype=np.uint32)
    parts = [ids[k : k + BLOCK_IDS] for k in range(0, len(ids), BLOCK_IDS)]
    if not parts:
        return Chunk(0, [], [])
    grid, named = np.zeros((2, BLOCK_IDS, len(parts)), dtype=np.int64)
    for k, part in enumerate(parts):
        grid[: len(part), k], named[: len(part), k] = part, _numbers(part)
    bounds = np.array([part.max() + 1 for part in parts], dtype=np.int64)
    mixture, ranges = _Mixture(len(parts)), _Ranges(np.zeros((len(parts), 4 * BLOCK_IDS + 8), dtype=">u2"))
    for step, live in enumerate(_steps(len(ids))):
        if live < len(mixture.rows):
            mixture.shrink(live)
        now, total = named[step, :live], mixture.bet()
        ranges.narrow(mixture.rows, *mixture.interval(now), total)
        new = np.flatnonzero(now == mixture.known)
        if len(new):
            ranges.narrow(new, grid[step, new], np.ones(len(new)), bounds[new])
        mixture.learn(now)
    for _ in range(4):
        ranges.shift(np.arange(len(parts)), ranges.low)
        ranges.low <<= _WORD
    codes = [int(bound).to_bytes(4, "big") + words[:end].tobytes() for bound, words, end in zip(bounds, ranges.words, ranges.ends)]
    return Chunk(len(ids), [zlib.crc32(part.astype("<u4").tobytes()) for part in parts], codes)


def decode_blocks(chunk: Chunk) -> list[np.ndarray | None]:
    """The ids of every block that ``encode_ids`` coded; None for a damaged one, which leaves the others readable."""
    if not chunk.size:
        return []
    blocks = len(chunk.codes)
    words = np.zeros((blocks, max(map(len, chunk.codes)) // 2 + 4), dtype=np.uint64)
    bounds = np.ones(blocks, dtype=np.int64)
    for k, code in enumerate(chunk.codes):
        bounds[k] = max(int.from_bytes(code[:4], "big"), 1)
        stored = np.frombuffer(code[4 : len(code) // 2 * 2], dtype=">u2")
        words[k, : len(stored)] = stored
    grid, names = np.zeros((BLOCK_IDS, blocks), dtype=np.uint32), np.zeros((blocks, BLOCK_IDS), dtype=np.uint32)
    mixture, ranges = _Mixture(blocks), _StoredRanges(words)
    for step, live in enumerate(_steps(chunk.size)):
        if live < len(mixture.rows):
            mixture.shrink(live)
        total = mixture.bet()
        now = mixture.number_at(ranges.place(mixture.rows, total))
        ranges.narrow(mixture.rows, *mixture.interval(now), total)
        new = np.flatnonzero(now == mixture.known)
        if len(new):
            found = ranges.place(new, bounds[new])
            ranges.narrow(new, found, np.ones(len(new)), bounds[new])
            names[new, now[new]] = found
        grid[step, :live] = names[mixture.rows, now]
        mixture.learn(now)
    ids = np.ascontiguousarray(grid.T).ravel()[: chunk.size]
    parts = [ids[k : k + BLOCK_IDS] for k in range(0, len(ids), BLOCK_IDS)]
    return [part if zlib.crc32(part.astype("<u4").tobytes()) == checksum else None for part, checksum in zip(parts, chunk.checksums)]


def decode_ids(chunk: Chunk) -> np.ndarray:
    """All ids that ``encode_ids`` coded; a damaged block raises ``ValueError``."""
    parts = decode_blocks(chunk)
    for k, part in enumerate(parts):
        if part is None:
            raise ValueError(f"block {k} is damaged")
    return np.concatenate([np.zeros(0, dtype=np.uint32), *parts])
