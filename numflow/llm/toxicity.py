"""Toxicity of texts, also where the words are disguised.

Insults are often written so that a word list misses them: digits and signs for letters (``1d10t``), single
letters with gaps (``i d i o t``), drawn-out letters (``idiooot``). Such a passage is read as the output of a
noisy channel: its characters allow several readings each, which form a lattice, and a Viterbi search finds the
most likely path under a language model of letters. The restored text is then scored by its words.

The letter model counts letters in threes over all documents. Labelled documents teach which words occur in toxic
texts more often than chance allows, and how often a text with so much evidence is toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.llm.storage import documents, written
from numflow.llm.words import text_slices
from numflow.session import read_table

#: Letters that digits and signs stand for.
STAND_INS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
#: Costs in nats: a sign that stands for a letter, a sign before or between letters that does not, a single gap
#: between single letters that ends a word, a wider one that does not, and a letter doubled by mistake.
STAND_IN, SIGN, GAP, WIDE_GAP, DOUBLE = 2.0, 8.0, 4.0, 4.0, 6.0
#: Characters of one passage that are decoded together; a longer one is decoded piece by piece.
PASSAGE = 4096
#: About how many labelled documents teach the words of the documents table; more are thinned out evenly.
LESSONS = 20_000
#: Most words that count as evidence, and how many of them may be there by chance.
LISTED, BY_CHANCE = 1 << 16, 1.0

_SIGN = re.escape("".join(STAND_INS))
_LETTER = "a-z\xdf-\xf6\xf8-\xff"
_DISGUISED = re.compile(
    rf"(?<![\w{_SIGN}])(?:"
    rf"[{_LETTER}{_SIGN}](?:[ ._-]{{1,3}}[{_LETTER}{_SIGN}](?![\w{_SIGN}])){{2,}}"
    rf"|[{_LETTER}]*+[{_SIGN}][\w{_SIGN}]*"
    rf"|[{_LETTER}]*?([{_LETTER}])\1\1[\w{_SIGN}]*)"
)
_WORD = re.compile(r"[^\W\d_]+")

#: Symbols of the letter model: the end of a word, a to z, any other letter. Bytes inside a character are skipped.
_SYMBOLS = " abcdefghijklmnopqrstuvwxyz~"
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[65:91] = _CLASS[97:123] = range(1, 27)
_CLASS[192:], _CLASS[128:192] = 27, -1


def toxicity_scores(docs: DataFrame, lessons: DataFrame, threshold: float = 0.7) -> DataFrame:
    """One row ``(doc_id, score, predicted)`` per row of ``docs``.

    ``lessons`` has a ``text`` and a 0/1 column ``toxic``; rows with a null in either teach nothing, and equal
    texts teach once. ``score`` is the estimated probability that the text is toxic, ``predicted`` is 1 from
    ``threshold`` on. A null or empty text has no evidence and gets the score of texts without any. Without
    lessons every score is 0.5. Rows with a repeated or null ``doc_id`` are returned as they occur, an empty
    table gives an empty result, and other columns are ignored. Texts may be of any length.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    letters = letter_costs(texts)
    model = learn(letters, lessons)
    scored = texts.mapInArrow(_Scores(letters, *model), f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the documents table, taught by the labels of two thirds of its documents."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    lessons = labelled_texts(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity_scores(docs, lessons).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = LESSONS) -> DataFrame:
    """Texts with their label, of about ``most`` labelled documents at the most, chosen by a hash of the id.

    The labels are thinned out before the join, so that texts need not be shuffled to meet them.
    """
    labels = labels.select("doc_id", "toxic").dropna()
    count = labels.count()
    if count > most:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(count)) < most)
    return docs.select("doc_id", "text").join(written(labels, "toxicity-labels"), "doc_id").select("text", "toxic")


def letter_costs(texts: DataFrame) -> dict[str, float]:
    """Cost in nats of each letter after the two before it, from all texts. A word starts after two blanks."""
    cells = texts.select("text").mapInArrow(_count_letters, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    size = len(_SYMBOLS)
    counts = np.zeros(size**3)
    for cell, n in cells.collect():
        counts[cell] = n
    counts = counts.reshape(size, size, size)
    chance = np.full(size, 1 / size)
    for seen in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        chance = (seen + size * chance) / (seen.sum(axis=-1, keepdims=True) + size)
    costs = -np.log(chance)
    return {x + y + z: float(costs[i, j, k]) for i, x in enumerate(_SYMBOLS) for j, y in enumerate(_SYMBOLS) for k, z in enumerate(_SYMBOLS)}


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the task's texts have each three symbols in a row."""
    size = len(_SYMBOLS)
    totals = np.zeros(size**3, dtype=np.int64)
    for batch in batches:
        for _, raw, offsets in text_slices(batch.column("text")):
            symbols = np.insert(_CLASS[raw], offsets, 0)
            symbols = symbols[symbols >= 0]
            ends = symbols == 0
            symbols = symbols[~ends | np.concatenate([[True], ~ends[:-1]])]
            symbols = np.repeat(symbols, np.where(symbols == 0, 2, 1))
            totals += np.bincount((symbols[:-2] * size + symbols[1:-1]) * size + symbols[2:], minlength=size**3)
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": pa.array(cells, pa.int32()), "n": pa.array(totals[cells])})


class Restorer:
    """Reads disguised passages of lower-case texts."""

    def __init__(self, costs: dict[str, float]) -> None:
        self.costs = costs
        self._read = lru_cache(maxsize=1 << 16)(self._decode)

    def restore(self, text: str) -> str:
        """The text with its disguised passages written plainly."""
        return _DISGUISED.sub(lambda match: self._passage(match.group()), text)

    def _passage(self, passage: str) -> str:
        if not _WORD.search(passage):
            return passage
        if len(passage) <= PASSAGE:
            return self._read(passage)
        return "".join(self._decode(passage[k : k + PASSAGE]) for k in range(0, len(passage), PASSAGE))

    def _decode(self, passage: str) -> str:
        """The cheapest path through the readings of the passage; a state is the last two symbols."""
        states: dict[str, tuple[float, tuple | None]] = {"  ": (0.0, None)}
        body = len(passage.rstrip("".join(STAND_INS)))
        steps = [_readings(character, len(list(run)), True) for character, run in groupby(passage[:body])]
        steps += [_readings(character, len(list(run)), False) for character, run in groupby(passage[body:])]
        for readings in [*steps, [(" ", 0.0)]]:
            after: dict[str, tuple[float, tuple | None]] = {}
            for reading, price in readings:
                for state, (cost, path) in states.items():
                    cost += price
                    for letter in reading:
                        symbol = letter if "a" <= letter <= "z" else "~" if letter.isalpha() else " "
                        if symbol == " " == state[1]:
                            continue
                        cost += self.costs[state + symbol]
                        state = "  " if symbol == " " else state[1] + symbol
                    if state not in after or cost < after[state][0]:
                        after[state] = (cost, (path, reading))
            states = after
        _, path = min(states.values(), key=lambda end: end[0])
        parts = []
        while path:
            path, reading = path
            parts.append(reading)
        return "".join(reversed(parts))[:-1]


@lru_cache(maxsize=4096)
def _readings(character: str, times: int, inside: bool) -> list[tuple[str, float]]:
    """What a character, repeated so many times before or after the last letter, may stand for, with costs."""
    if character in STAND_INS:
        letters = [(letter, STAND_IN) for letter in STAND_INS[character]]
        doubled = [(2 * letter, STAND_IN) for letter, _ in letters if times > 1]
        return [(character * times, SIGN if inside else 0.0), *letters, *doubled]
    if character in " ._-":
        return [(character * times, GAP if times == 1 else 0.0), ("", 0.0 if times == 1 else WIDE_GAP)]
    if times == 1 or not character.isalpha():
        return [(character * times, 0.0)]
    return [(2 * character, 0.0), (character, DOUBLE if times == 2 else 0.0)]


def learn(letters: dict[str, float], lessons: DataFrame) -> tuple[dict[str, float], float, float]:
    """Words that are evidence, with their weights, and how a sum of evidence ``x`` turns into a score:
    the logistic function of ``base + slope * x``."""
    lessons = lessons.select("text", F.col("toxic").cast("int").alias("toxic")).dropna()
    lessons = lessons.groupBy("text").agg(F.max("toxic").alias("toxic"))
    known = written(lessons.mapInArrow(_Lessons(letters), "toxic int, words array<string>"), "toxicity-lessons")
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return {}, float(np.log((toxic + 1) / (total - toxic + 1))), 0.0

    words = known.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
    words = written(words.where("n > 1"), "toxicity-words")
    share = F.lit(toxic / total)
    clean = F.col("n") - F.col("t")
    surprise = 2 * (F.col("t") * F.log(F.col("t") / F.col("n") / share) + F.when(clean > 0, clean * F.log(clean / F.col("n") / (1 - share))).otherwise(0))
    least = 2 * np.log(max(words.count(), 1) / BY_CHANCE)
    strong = words.where("t > 0").where(F.col("t") / F.col("n") > share).withColumn("surprise", surprise).where(F.col("surprise") > float(least))
    counts = {row["word"]: (row["n"], row["t"]) for row in strong.orderBy(F.desc("surprise"), "word").limit(LISTED).collect()}

    # A lesson's own words must not vouch for it, so its evidence comes from the other lessons.
    evidence = known.mapInArrow(_Evidence(counts, total, toxic), "toxic int, evidence double")
    bins = evidence.groupBy("toxic", F.round("evidence").alias("x")).count().collect()
    x, y, n = (np.array([row[name] for row in bins], dtype=float) for name in ("x", "toxic", "count"))
    base, slope = _fit(x, y, n)
    return {word: _weight(n, t, total, toxic) for word, (n, t) in counts.items()}, base, slope


def _weight(n: int, t: int, total: int, toxic: int) -> float:
    """How much more often toxic texts have a word than others do, in nats."""
    return float(np.log((t + 0.5) / (toxic + 1)) - np.log((n - t + 0.5) / (total - toxic + 1)))


def _fit(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Base and slope of a logistic curve by Newton's method, with a weak pull towards slope 1 and base 0."""
    design, aim = np.stack([np.ones_like(x), x], axis=1), np.array([0.0, 1.0])
    pull, found = np.array([0.01, 1.0]), np.array([0.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        slope = design.T @ (n * (chance - y)) + pull * (found - aim)
        curve = (design * (n * chance * (1 - chance))[:, None]).T @ design + np.diag(pull)
        step = np.linalg.solve(curve, slope)
        found = found - np.clip(step, -1, 1)
    return float(found[0]), float(found[1])


class _Lessons:
    """Distinct words of each restored lesson."""

    def __init__(self, letters: dict[str, float]) -> None:
        self.letters = letters

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(self.letters)
        for batch in batches:
            words = [sorted(set(_WORD.findall(restorer.restore(text.lower())))) for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"toxic": batch.column("toxic"), "words": pa.array(words, pa.list_(pa.string()))})


class _Evidence:
    """Evidence in each lesson, as if the lesson itself had not been seen."""

    def __init__(self, counts: dict[str, tuple[int, int]], total: int, toxic: int) -> None:
        self.counts, self.total, self.toxic = counts, total, toxic

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for own, words in zip(batch.column("toxic").to_pylist(), batch.column("words").to_pylist()):
                found = [self.counts[word] for word in words if word in self.counts]
                sums.append(sum(_weight(n - 1, t - own, self.total - 1, self.toxic - own) for n, t in found))
            yield pa.record_batch({"toxic": batch.column("toxic"), "evidence": pa.array(sums, pa.float64())})


class _Scores:
    """Score of each text."""

    def __init__(self, letters: dict[str, float], weights: dict[str, float], base: float, slope: float) -> None:
        self.letters, self.weights, self.base, self.slope = letters, weights, base, slope

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, listed = Restorer(self.letters), self.weights.keys()
        for batch in batches:
            found = [set(_WORD.findall(restorer.restore(text.lower()))) & listed if text else () for text in batch.column("text").to_pylist()]
            evidence = np.array([sum(map(self.weights.__getitem__, words)) for words in found], dtype=float)
            scores = 1 / (1 + np.exp(-np.clip(self.base + self.slope * evidence, -30, 30)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})
