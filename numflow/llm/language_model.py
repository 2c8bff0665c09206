"""Language-model scores by deleted interpolation.

The probability of a token after another mixes three estimates: how often the pair followed this context, how
often the token occurs at all, and a uniform share for the unknown. The mixture weights depend on how often
the context was seen, in buckets of doubling frequency. They are learned by expectation-maximisation on
held-out counts: every training document is scored with its own counts deleted.

Counts cover the whole corpus. Documents are cut into blocks; each block sends its distinct tokens and pairs,
as packed 64-bit hashes, to the tasks that own these key ranges, and gets back their totals in the same order.
No task and no machine ever holds the model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.llm.packed import pack, range_bounds, run_starts, unpack
from numflow.llm.storage import documents, shuffle_partitions, written
from numflow.llm.words import mix, text_slices, word_hashes

#: Text in a block.
BLOCK_BYTES = 8 << 20
ROUNDS = 50

START, END = np.uint64(1), np.uint64(2)
BUCKETS, LEVELS = 40, 32

SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row of scores per row of ``docs``; rows where ``held_out`` is true teach the model nothing.

    A text's tokens are its words (A-Z as a-z, white space from tab to carriage return and space) and one end
    token. ``n_known`` counts its tokens that training texts hold, ``train_tokens`` all tokens of training
    texts. ``score`` is the text's log10 probability under the model, ``base_score`` that under add-one token
    frequencies. A null text counts as empty and is the end token alone. Repeated rows count and are returned
    as they occur, an empty table gives no rows, and other columns are ignored.

    ``docs`` is read twice and must come in the same order both times, as a stored table does.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    ranges = 2 * shuffle_partitions(spark)
    asked = texts.mapInArrow(_Ask(ranges), "block long, part int, keys binary, counts binary")
    totals = written(asked.repartition("part").mapInArrow(_Answer(ranges), "block long, part int, totals binary, tokens long, types long"), "ngram-totals")
    size = totals.where("block = -1").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    answers = totals.where("block >= 0").select("block", "part", "totals")

    blocks = texts.mapInArrow(_blocks, "block long, doc_ids array<bigint>, held_out array<boolean>, counts array<int>, keys binary, words binary, places binary")
    cells = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    cells = cells.applyInArrow(_evidence(*size), "bucket int, pair int, token int, n double, pair_sum double, token_sum double")
    cells = cells.groupBy("bucket", "pair", "token").agg(*[F.sum(x).alias(x) for x in ("n", "pair_sum", "token_sum")])
    weights = fit_weights(cells.toPandas().to_numpy(dtype=float), size[1])
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(weights, *size), SCORES)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the documents table under a model of six sevenths of it, chosen by ``doc_id``."""
    return score_documents(documents(spark, tables_dir), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)


def fit_weights(cells: np.ndarray, types: int) -> np.ndarray:
    """Mixture weights (pair, token, uniform) per context bucket from held-out evidence.

    ``cells`` has rows (bucket, _, _, tokens, sum of their pair estimates, sum of their token estimates). A
    bucket starts from the weights of all buckets together, which are also its weights if it has no evidence.
    """
    weights = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
    if not len(cells):
        return weights
    bucket, n = cells[:, 0].astype(int), cells[:, 3]
    parts = np.stack([cells[:, 4] / n, cells[:, 5] / n, np.full(len(n), 1 / (types + 1))], axis=1)

    def fit(start: np.ndarray, groups: np.ndarray) -> np.ndarray:
        found = start.copy()
        for _ in range(ROUNDS):
            share = found[groups] * parts
            share *= (n / share.sum(axis=1))[:, None]
            total = np.stack([np.bincount(groups, share[:, k], len(start)) for k in range(3)], axis=1)
            seen = total.sum(axis=1) > 0
            found[seen] = (total[seen] + 1e-3) / (total[seen] + 1e-3).sum(axis=1, keepdims=True)
        return found

    overall = fit(weights[:1], np.zeros(len(n), dtype=int))
    return fit(np.tile(overall, (BUCKETS, 1)), bucket)


class _Block:
    """Tokens of some documents: each document's start symbol, words and end, as hashes in one array."""

    def __init__(self, number: int, held: list[tuple]) -> None:
        self.number = number
        self.doc_ids = [x for ids, _, _, _ in held for x in ids]
        self.held_out = np.concatenate([x for _, x, _, _ in held])
        counts = np.concatenate([np.diff(bounds) for _, _, _, bounds in held])
        self.counts = counts + 2
        starts = np.cumsum(self.counts) - self.counts
        self.tokens = np.empty(int(self.counts.sum()), dtype=np.uint64)
        inner = np.ones(len(self.tokens), dtype=bool)
        inner[starts] = inner[starts + self.counts - 1] = False
        self.tokens[inner] = np.concatenate([words for _, _, words, _ in held])
        self.tokens[starts], self.tokens[starts + self.counts - 1] = START, END


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """The task's documents as blocks, numbered by task and position."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for first, raw, offsets in text_slices(batch.column("text")):
            count = len(offsets) - 1
            ids, out = (batch.column(x).slice(first, count) for x in ("doc_id", "held_out"))
            held.append((ids.to_pylist(), out.to_numpy(zero_copy_only=False), *word_hashes(raw, offsets)))
            size += len(raw)
            if size >= BLOCK_BYTES:
                yield _Block(number, held)
                number, held, size = number + 1, [], 0
    if held:
        yield _Block(number, held)


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


class _Ask:
    """Each block's distinct tokens and pairs, with their counts in its training documents."""

    def __init__(self, ranges: int) -> None:
        self.ranges = ranges

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _cut(batches):
            teaches = np.repeat(~block.held_out.astype(bool), block.counts)
            follows = np.flatnonzero(block.tokens != START)
            pairs = _pairs(block.tokens[follows - 1], block.tokens[follows])
            rows = []
            for order, (keys, counted) in enumerate(((block.tokens, teaches), (pairs, teaches[follows]))):
                distinct, place = np.unique(keys, return_inverse=True)
                counts = np.bincount(place, counted, len(distinct)).astype(np.uint32)
                bounds = range_bounds(distinct, self.ranges)
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    if b > a:
                        rows.append((block.number, order * self.ranges + k, pack(distinct[a:b]), counts[a:b].tobytes()))
            kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=["block", "part", "keys", "counts"])


class _Answer:
    """The corpus totals of every asked key, in the order of the asking block; and the totals over all tokens."""

    def __init__(self, ranges: int) -> None:
        self.ranges = ranges

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: dict[int, list[tuple[int, bytes, bytes]]] = {}
        for batch in batches:
            for block, part, keys, counts in zip(*(batch.column(k).to_pylist() for k in range(4))):
                asked.setdefault(part, []).append((block, keys, counts))
        tokens = types = 0
        for part, own in asked.items():
            keys = [unpack(x) for _, x, _ in own]
            ends = np.cumsum([len(x) for x in keys])
            joined = np.concatenate(keys)
            counts = np.concatenate([np.frombuffer(x, dtype=np.uint32) for _, _, x in own]).astype(np.int64)
            order = np.argsort(joined, kind="stable")
            starts = run_starts(joined[order])
            sums = np.add.reduceat(counts[order], starts)
            totals = np.empty(len(joined), dtype=np.uint32)
            totals[order] = np.repeat(sums, np.diff(starts, append=len(joined)))
            if part < self.ranges:
                real = sums[joined[order][starts] != START]
                tokens, types = tokens + int(real.sum()), types + int((real > 0).sum())
            yield _answers([x for x, _, _ in own], [part] * len(own), [x.tobytes() for x in np.split(totals, ends[:-1])], 0, 0)
        yield _answers([-1], [-1], [b""], tokens, types)


def _answers(blocks: list[int], parts: list[int], totals: list[bytes], tokens: int, types: int) -> pa.RecordBatch:
    many = len(blocks)
    columns = [pa.array(blocks, pa.int64()), pa.array(parts, pa.int32()), pa.array(totals, pa.binary())]
    return pa.record_batch([*columns, pa.array([tokens] * many, pa.int64()), pa.array([types] * many, pa.int64())], names=["block", "part", "totals", "tokens", "types"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks in the form in which they meet their totals.

    ``keys`` holds the distinct token hashes, ``words`` the tokens numbered by falling frequency in the block,
    and ``places`` where each number stands among the keys. Numbers are laid out by byte place, which the
    shuffle's compression likes.
    """
    for block in _cut(batches):
        keys, place, counts = np.unique(block.tokens, return_inverse=True, return_counts=True)
        places = np.argsort(-counts, kind="stable").astype(np.uint32)
        number = np.empty(len(places), dtype=np.uint32)
        number[places] = np.arange(len(places), dtype=np.uint32)
        columns = [
            pa.array([block.number], pa.int64()),
            pa.array([block.doc_ids], pa.list_(pa.int64())),
            pa.array([block.held_out.tolist()], pa.list_(pa.bool_())),
            pa.array([block.counts.tolist()], pa.list_(pa.int32())),
            *(pa.array([x], pa.binary()) for x in (pack(keys), _planes(number[place]), _planes(places))),
        ]
        yield pa.record_batch(columns, names=["block", "doc_ids", "held_out", "counts", "keys", "words", "places"])


def _planes(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unplaned(blob: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(blob, dtype=np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


class _Known:
    """A block's tokens with what the corpus knows about them.

    For every token but the start symbols, in order: ``row`` (its document), ``token`` and ``pair`` (places of
    the token and of the pair with its context), and the training counts ``of_token``, ``of_pair`` and
    ``of_context``.
    """

    def __init__(self, block: pa.Table, totals: pa.Table) -> None:
        row = {name: block.column(name)[0] for name in block.column_names}
        self.doc_ids, self.held_out = row["doc_ids"].as_py(), np.array(row["held_out"].as_py(), dtype=bool)
        counts = np.array(row["counts"].as_py())
        keys = unpack(row["keys"].as_py())
        place = _unplaned(row["places"].as_py())[_unplaned(row["words"].as_py())]
        follows = np.flatnonzero(keys[place] != START)
        self.row = np.repeat(np.arange(len(counts)), counts)[follows]
        self.token, context = place[follows], place[follows - 1]
        distinct, self.pair = np.unique(_pairs(keys[context], keys[self.token]), return_inverse=True)
        parts = sorted(zip(totals.column("part").to_pylist(), totals.column("totals").to_pylist()))
        known = np.frombuffer(b"".join(x for _, x in parts), dtype=np.uint32).astype(float)
        if len(known) != len(keys) + len(distinct):
            raise ValueError("the documents came in another order the second time; pass a stored table")
        self.of_token, self.of_context = known[self.token], known[context]
        self.of_pair = known[len(keys) :][self.pair]
        self.context = context

    def own_counts(self, places: np.ndarray) -> np.ndarray:
        """How often each token's place occurs in the token's own document."""
        _, which, counts = np.unique(self.row * (int(places.max()) + 1) + places.astype(np.int64), return_inverse=True, return_counts=True)
        return counts[which]


def _bucket(of_context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(of_context + 1).astype(int), BUCKETS - 1)


def _evidence(tokens: int, types: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Estimates for a block's training tokens without their own document's counts, gathered in cells.

    A cell joins tokens of one context bucket whose estimates differ by less than a factor of two, so the
    table of all cells has a fixed size.
    """

    def evidence(block: pa.Table, totals: pa.Table) -> pa.Table:
        known = _Known(block, totals)
        use = ~known.held_out[known.row]
        length = np.bincount(known.row)[known.row]
        of_context = known.of_context - known.own_counts(known.context)
        by_pair = (known.of_pair - known.own_counts(known.pair)) / np.maximum(of_context, 1)
        by_token = (known.of_token - known.own_counts(known.token)) / np.maximum(tokens - length, 1)
        by_pair, by_token, bucket = by_pair[use], by_token[use], _bucket(np.maximum(of_context[use], 0))
        levels = [np.clip(-np.log2(np.maximum(x, 2.0**-LEVELS)), 0, LEVELS).astype(int) for x in (by_pair, by_token)]
        cells, which = np.unique((bucket * (LEVELS + 1) + levels[0]) * (LEVELS + 1) + levels[1], return_inverse=True)
        sums = [np.bincount(which, x, len(cells)).astype(float) for x in (np.ones(len(which)), by_pair, by_token)]
        places = (cells // (LEVELS + 1) ** 2, cells // (LEVELS + 1) % (LEVELS + 1), cells % (LEVELS + 1))
        names = ("bucket", "pair", "token", "n", "pair_sum", "token_sum")
        return pa.table([*(pa.array(x, pa.int32()) for x in places), *map(pa.array, sums)], names=names)

    return evidence


def _score(weights: np.ndarray, tokens: int, types: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores of a block's documents."""

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        known = _Known(block, totals)
        share = weights[_bucket(known.of_context)]
        model = share[:, 0] * known.of_pair / np.maximum(known.of_context, 1)
        model += share[:, 1] * known.of_token / max(tokens, 1) + share[:, 2] / (types + 1)
        base = (known.of_token + 1) / (tokens + types + 1)
        many = len(known.doc_ids)
        total = lambda x: np.bincount(known.row, x, many)
        return pa.table(
            {
                "doc_id": pa.array(known.doc_ids, pa.int64()),
                "held_out": pa.array(known.held_out),
                "n_tokens": pa.array(np.bincount(known.row, minlength=many)),
                "n_known": pa.array(total(known.of_token > 0).astype(np.int64)),
                "train_tokens": pa.array([tokens] * many, pa.int64()),
                "base_score": pa.array(total(np.log10(base))),
                "score": pa.array(total(np.log10(model))),
            }
        )

    return score
