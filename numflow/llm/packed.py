"""Exchange of very many 64-bit keys between tasks as packed blocks instead of single rows.

A task sorts its keys and sends one row per key range: the differences of neighbouring keys, laid out by
byte place, so that the shuffle's compression removes their leading zeros. A range of keys meets in one
task, which joins the blocks with array operations. The number of ranges follows the session's shuffle
partitions, so ranges stay small as the data grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def pack(keys: np.ndarray) -> bytes:
    """Sorted unsigned 64-bit keys as bytes."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(blob: bytes) -> np.ndarray:
    """The keys that ``pack`` stored."""
    planes = np.frombuffer(blob, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The columns after ``part`` of all rows of one part, part after part; the rows must be sorted by it.

    A task may get many parts, so only one at a time is held.
    """
    columns: list[list] = []
    last = None
    for batch in batches:
        for part, *values in zip(*(batch.column(k).to_pylist() for k in range(batch.num_columns))):
            if part != last and columns:
                yield columns
                columns = []
            last = part
            columns = columns or [[] for _ in values]
            for column, value in zip(columns, values):
                column.append(value)
    if columns:
        yield columns


def range_bounds(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal parts of the 64-bit key space begins in the sorted ``keys``."""
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Positions in the sorted ``keys`` at which a new value begins."""
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(new)
