"""Language identification with unigram pieces, summed over all segmentations.

Each language is a distribution over the pieces of one fixed public vocabulary. The probability of a word is the
sum over every way to cut it into pieces, which a forward pass over its characters gives without listing them.
Piece probabilities come from labelled texts by expectation-maximisation: every segmentation counts with its
probability. A text belongs to the language under which its words are most probable.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from numflow.llm.encoding import vocabulary_path
from numflow.llm.storage import documents, written

VOCABULARY = "piece_bpe_32k.model"
#: Labelled texts per language from which the piece probabilities are learned, about: all of them if there
#: are fewer, else those with the smallest hashes of their ids.
FIT_TEXTS = 1500
ROUNDS = 2
#: Runs of letters longer than this are taken in parts, in scoring and in learning.
WORD_CHARS, LEARNED_CHARS = 4096, 512
#: Characters and starts of pieces that are worked on together.
CELLS = 1 << 20
#: Scored words that a task keeps.
KEPT_WORDS = 400_000

# What counts as a word character without being a letter or a decimal digit: fractions, Roman numerals and the like.
_NUMBERS = "".join(x for x in map(chr, range(0x20000)) if x.isalnum() and not x.isalpha() and not x.isdecimal())
_LETTERS = re.compile(rf"[^\W\d_{_NUMBERS}]+")
_LETTERS_OR_NUMBERS = re.compile(r"[^\W\d_]+")
_UNKNOWN = 1e-7


def letter_runs(text: str) -> list[str]:
    """The runs of letters of a text. The long list of numbers is only looked at where there are some."""
    runs = _LETTERS_OR_NUMBERS.findall(text)
    return runs if all(map(str.isalpha, runs)) else _LETTERS.findall(text)


class Pieces:
    """The vocabulary's pieces in a form in which many words find theirs at once."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        texts = {model.id_to_piece(k).lower() for k in range(model.get_piece_size()) if not model.is_control(k) and not model.is_byte(k)}
        self.texts = sorted(x for x in texts if x)
        sizes = np.array([len(x) for x in self.texts])
        self.lengths = np.unique(sizes).tolist()
        chars = np.array(self.texts).view(np.uint32).reshape(len(sizes), -1)
        hashes, begun = np.zeros(len(sizes), dtype=np.uint64), []
        for k in range(chars.shape[1]):
            hashes[sizes > k] = self._next(hashes[sizes > k], chars[sizes > k, k])
            begun.append(hashes[sizes > k + 1])
        # What only begins a piece is number -1.
        self.hashes, first = np.unique(np.concatenate([hashes, *begun]), return_index=True)
        self.order = np.where(first < len(sizes), first, -1)

    @staticmethod
    def _next(total: np.ndarray, chars: np.ndarray) -> np.ndarray:
        total = (total ^ chars) * np.uint64(0x9E3779B97F4A7C15)
        return total ^ (total >> np.uint64(32))

    def find(self, chars: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each start and end in the padded words: the words with a piece there, and their pieces.

        Single characters are given for all words that reach so far, with -1 for those that are no piece.
        """
        columns = np.ascontiguousarray(chars.T)
        longer = np.count_nonzero(columns, axis=1)
        for start in range(len(columns)):
            rows = np.arange(longer[start])
            total = np.zeros(len(rows), dtype=np.uint64)
            for end in range(start + 1, min(len(columns), start + self.lengths[-1]) + 1):
                # The longest words come first.
                reach = np.searchsorted(rows, longer[end - 1])
                rows = rows[:reach]
                if not reach:
                    break
                total = self._next(total[:reach], columns[end - 1][rows])
                at = np.minimum(np.searchsorted(self.hashes, total), len(self.hashes) - 1)
                begun = self.hashes[at] == total
                found = np.where(begun, self.order[at], -1)
                has = found >= 0
                if end == start + 1:
                    yield start, end, rows, found
                elif has.any():
                    yield start, end, rows[has], found[has]
                rows, total = rows[begun], total[begun]


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def word_parts(words: list[str], longest: int) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words marked at their start, and the word that each belongs to: some of similar length at a time.

    Only a word of more than ``longest`` characters is in several parts.
    """
    parts = [(word[start : start + longest], k) for k, word in enumerate("▁" + x for x in words) for start in range(0, len(word), longest)]
    parts.sort(key=lambda part: len(part[0]))
    start = 0
    for end in range(1, len(parts) + 1):
        if end == len(parts) or len(parts[end][0]) * (end + 1 - start) > CELLS:
            yield [x for x, _ in parts[start:end]], np.array([k for _, k in parts[start:end]], dtype=np.int64)
            start = end


def _padded(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of the parts as numbers, longest part first, and the order in which they stand."""
    order = np.argsort([-len(x) for x in parts], kind="stable")
    text = np.array([parts[k] for k in order])
    return text.view(np.uint32).reshape(len(parts), -1), order


def word_log_probs(words: list[str], probs: np.ndarray, vocabulary: Pieces) -> np.ndarray:
    """Log probability of every word (rows) in every language (columns), over all segmentations."""
    logs = np.zeros((len(words), probs.shape[1]))
    table = np.vstack([probs, np.zeros((1, probs.shape[1]))])
    reach = vocabulary.lengths[-1]
    for parts, owner in word_parts(words, WORD_CHARS):
        chars, order = _padded(parts)
        sizes = (chars != 0).sum(axis=1)
        forward = np.zeros((chars.shape[1] + 1, len(parts), probs.shape[1]))
        forward[0] = 1
        scale = np.zeros(forward.shape[1:])
        for start, end, rows, found in vocabulary.find(chars):
            if end == start + 1 and start and start % 16 == 0:
                # The numbers of long words would otherwise become too small to tell from 0.
                window = forward[start : start + reach, : len(found)]
                top = window.max(axis=0)
                window /= top
                scale[: len(found)] += np.log(top)
            step = table[found]
            if end == start + 1:
                step[found < 0] = _UNKNOWN
            forward[end, rows] += forward[start, rows] * step
        np.add.at(logs, owner[order], np.log(forward[sizes, np.arange(len(parts))]) + scale)
    return logs


def expected_pieces(counts: Counter, probs: np.ndarray, vocabulary: Pieces) -> np.ndarray:
    """Expected number of times that each piece occurs in the counted words, over all segmentations."""
    words = list(counts)
    total = np.zeros(len(probs))
    for parts, owner in word_parts(words, LEARNED_CHARS):
        total += _expected_in(parts, np.array([counts[words[k]] for k in owner], dtype=float), probs, vocabulary)
    return total


def _expected_in(parts: list[str], counts: np.ndarray, probs: np.ndarray, vocabulary: Pieces) -> np.ndarray:
    """``expected_pieces`` of some parts. The long numbers have room for the probabilities of LEARNED_CHARS."""
    chars, order = _padded(parts)
    weight, sizes, count = counts[order], (chars != 0).sum(axis=1), len(parts)
    forward, backward = np.zeros((2, chars.shape[1] + 1, count), dtype=np.longdouble if chars.shape[1] > 40 else float)
    forward[0], backward[sizes, np.arange(count)] = 1, 1
    spans = [(a, b, rows, found, np.where(found < 0, _UNKNOWN, probs[found])) for a, b, rows, found in vocabulary.find(chars)]
    for start, end, rows, found, step in spans:
        forward[end, rows] += forward[start, rows] * step
    for start, end, rows, found, step in sorted(spans, key=lambda x: -x[1]):
        backward[start, rows] += backward[end, rows] * step
    total = np.zeros(len(probs))
    scale = weight / forward[sizes, np.arange(count)]
    for start, end, rows, found, step in spans:
        has = found >= 0
        share = forward[start, rows] * step * backward[end, rows] * scale[rows]
        total += np.bincount(found[has], share[has].astype(float), len(probs))
    return total


class _Expected:
    """Expected piece counts per language from the task's labelled texts."""

    def __init__(self, path: str, model) -> None:
        self.path, self.model = path, model

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, (langs, probs) = pieces(self.path), self.model.value
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words.setdefault(lang, Counter()).update(letter_runs(text.lower()))
            for lang, counts in words.items():
                if counts:
                    own = probs[:, langs.index(lang)] if lang in langs else np.full(len(vocabulary.texts), 1 / len(vocabulary.texts))
                    total = expected_pieces(counts, own, vocabulary)
                    seen = np.flatnonzero(total > 0)
                    yield pa.record_batch({"lang": pa.array([lang] * len(seen), pa.string()), "piece": pa.array(seen, pa.int32()), "total": total[seen]})


def fit_languages(labelled: DataFrame, path: str, fit_texts: int = FIT_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, learned from the columns ``doc_id``, ``text`` and ``lang``.

    Rows with a null text or language teach nothing. Without any labelled row there are no languages.
    """
    spark = labelled.sparkSession
    rows = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    share = rows.groupBy("lang").agg((F.lit(float(fit_texts)) / F.count("*")).alias("share"))
    share = written(share, "language-shares")
    drawn = F.shiftrightunsigned(F.xxhash64(F.coalesce("doc_id", F.lit(0))), 11) / F.lit(float(1 << 53))
    sample = written(rows.join(share, "lang").where(drawn < F.col("share")).select("lang", "text"), "language-sample")
    size = len(pieces(path).texts)
    langs, probs = [], np.zeros((size, 0))
    for _ in range(ROUNDS):
        model = spark.sparkContext.broadcast((langs, probs))
        totals = sample.mapInArrow(_Expected(path, model), "lang string, piece int, total double")
        table = totals.groupBy("lang", "piece").agg(F.sum("total").alias("total")).toPandas()
        langs = sorted(table["lang"].unique())
        probs = np.full((size, len(langs)), 0.01)
        probs[table["piece"], [langs.index(x) for x in table["lang"]]] += table["total"]
        probs /= probs.sum(axis=0)
    return langs, probs


class _Scorer:
    """A worker's language model with the words scored lately."""

    def __init__(self, path: str, langs: list[str], probs: np.ndarray) -> None:
        self.vocabulary, self.langs, self.probs = pieces(path), langs, probs
        self.places: dict[str, int] = {}
        self.logs = np.zeros((0, len(langs) + 1))

    def _learn(self, new: list[str]) -> None:
        """Score words that were not seen lately; the last column counts their runs of letters."""
        runs = [letter_runs(x.lower()) for x in new]
        counts = np.array([len(x) for x in runs])
        logs = np.zeros((len(new), len(self.langs) + 1))
        logs[:, -1] = counts
        if counts.any():
            flat = word_log_probs([x for found in runs for x in found], self.probs, self.vocabulary)
            np.add.at(logs[:, :-1], np.repeat(np.arange(len(new)), counts), flat)
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.logs = np.vstack([self.logs, logs])

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language and score of each text, and whether it has a letter."""
        words = [(x or "").split() for x in texts]
        if len(self.places) > KEPT_WORDS:
            self.places, self.logs = {}, self.logs[:0]
        new = list(set().union(*words).difference(self.places))
        for start in range(0, len(new), 50_000):
            self._learn(new[start : start + 50_000])
        counts = np.array([len(x) for x in words])
        total = np.zeros((len(texts), len(self.langs) + 1))
        if counts.any():
            at = np.fromiter((self.places[x] for found in words for x in found), np.int64, counts.sum())
            starts = np.cumsum(counts) - counts
            total[counts > 0] = np.add.reduceat(self.logs[at], starts[counts > 0])
        known = total[:, -1] > 0
        if not self.langs:
            return ["und"] * len(texts), np.zeros(len(texts)), known
        total = total[:, :-1]
        best = total.argmax(axis=1)
        scores = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.langs[k] if has else "und" for k, has in zip(best, known)], np.where(known, scores, 0.0), known


def predict_language(text: Column, path: str, model) -> Column:
    """``struct(lang, score, has_letter)`` of a text under a broadcast model of ``fit_languages``.

    ``score`` is the language's probability among those learned, all taken as equally likely beforehand. A
    text that is null or has no letter is ``und`` with score 0, and so is every text if no language was learned.
    """

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(path, *model.value)
        for column in columns:
            langs, scores, letters = [], [], []
            for start in range(0, len(column), 500):
                some = scorer.predict(column.slice(start, 500).to_pylist())
                langs += some[0]
                scores += some[1].tolist()
                letters += some[2].tolist()
            found = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(letters, pa.bool_())]
            yield pa.StructArray.from_arrays(found, names=["lang", "score", "has_letter"])

    return F.arrow_udf(predict, "lang string, score double, has_letter boolean")(text.cast("string"))


def _held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _fitted(docs: DataFrame, path: str):
    labelled = docs.where(~_held_out())
    return docs.sparkSession.sparkContext.broadcast(fit_languages(labelled, path))


def identify_languages(docs: DataFrame, path: str) -> DataFrame:
    """One row ``(doc_id, held_out, lang_pred, score)`` per document.

    The model learns from three quarters of the documents, chosen by ``doc_id``; predictions see the text
    alone. A document with a null ``doc_id`` is predicted like any other. Repeated rows are returned as often
    as they occur, an empty table gives no rows, and other columns are ignored.
    """
    found = docs.select("doc_id", _held_out().alias("held_out"), predict_language(F.col("text"), path, _fitted(docs, path)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted languages of the documents table."""
    return identify_languages(documents(spark, tables_dir), vocabulary_path(VOCABULARY))


def keep_identified(docs: DataFrame, path: str) -> DataFrame:
    """The rows of ``docs`` whose text has a language: it is not null and has a letter. All columns are kept.

    Without labelled rows to learn from, such texts are kept all the same.
    """
    return docs.where(predict_language(F.col("text"), path, _fitted(docs, path))["has_letter"])
