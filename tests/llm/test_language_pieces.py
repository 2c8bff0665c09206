"""Piece probabilities summed over all segmentations, against the sum over segmentations that are listed."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from numflow.llm.encoding import vocabulary_path
from numflow.llm.language import VOCABULARY, expected_pieces, identify_languages, letter_runs, pieces, word_log_probs

LONG = "donaudampfschifffahrtsgesellschaftskapitänsmützen" * 3


@pytest.fixture(scope="module")
def vocabulary():
    return pieces(vocabulary_path(VOCABULARY))


def _exact(word: str, places: dict[str, int], probs: np.ndarray) -> float:
    """Log probability of a long word, with fractions that lose nothing."""
    sums = [Fraction(1)]
    for end in range(1, len(word) + 1):
        total = Fraction(0)
        for start in range(max(0, end - 20), end):
            piece = word[start:end]
            if piece in places:
                total += sums[start] * Fraction(float(probs[places[piece]]))
            elif end == start + 1:
                total += sums[start] * Fraction(1e-7)
        sums.append(total)
    bits = sums[-1].denominator.bit_length() - sums[-1].numerator.bit_length()
    return float(np.log(float(sums[-1] * 2**bits)) - bits * np.log(2))


def _listed(word: str, places: dict[str, int], probs: np.ndarray) -> tuple[float, Counter]:
    """Sum over all segmentations, listed one by one, and how much each piece has in it."""
    if not word:
        return 1.0, Counter()
    total, share = 0.0, Counter()
    for end in range(1, len(word) + 1):
        piece = word[:end]
        chance = probs[places[piece]] if piece in places else 1e-7 if end == 1 else 0
        if chance:
            rest, inner = _listed(word[end:], places, probs)
            total += chance * rest
            for key, value in inner.items():
                share[key] += chance * value
            if piece in places:
                share[places[piece]] += chance * rest
    return total, share


def test_word_probabilities(vocabulary):
    probs = np.random.default_rng(3).dirichlet(np.ones(len(vocabulary.texts)), 2).T
    places = {text: k for k, text in enumerate(vocabulary.texts)}
    words = ["a", "house", "straße", "ŋŋ", "неба", LONG, "x" * 700]
    got = word_log_probs(words, probs, vocabulary)
    for word, row in zip(words, got):
        for lang in range(2):
            if len(word) < 10:
                assert row[lang] == pytest.approx(np.log(_listed("▁" + word, places, probs[:, lang])[0]))
            else:
                assert row[lang] == pytest.approx(_exact("▁" + word, places, probs[:, lang]), rel=1e-9)


def test_expected_pieces(vocabulary):
    probs = np.random.default_rng(4).dirichlet(np.ones(len(vocabulary.texts)))
    places = {text: k for k, text in enumerate(vocabulary.texts)}
    wanted = np.zeros(len(probs))
    for word, n in {"river": 3, "été": 1}.items():
        total, share = _listed("▁" + word, places, probs)
        for key, value in share.items():
            wanted[key] += n * value / total
    assert expected_pieces(Counter(river=3, été=1), probs, vocabulary) == pytest.approx(wanted)
    long = expected_pieces(Counter({LONG: 2}), probs, vocabulary)
    sizes = np.array([len(text) for text in vocabulary.texts])
    assert (long * sizes).sum() == pytest.approx(2 * (len(LONG) + 1), rel=1e-3)


def test_only_letters_make_a_language(spark):
    rows = [(k, "the river runs under the bridge", "en") for k in range(40)] + [(k, x, None) for k, x in enumerate(("² ½ ① Ⅷ 12", "x²", "", None), 100)]
    found = {r.doc_id: r.lang_pred for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary_path(VOCABULARY)).collect()}
    assert [found[k] for k in range(100, 104)] == ["und", "en", "und", "und"]


def test_pieces_are_sought_only_where_one_begins(vocabulary):
    chars = np.array(["▁zqxjvkzqxjvkzqxj", "▁the"]).view(np.uint32).reshape(2, -1)
    words = ("▁zqxjvkzqxjvkzqxj", "▁the")
    found = {(words[row][a:b], piece) for a, b, rows, places in vocabulary.find(chars) for row, piece in zip(rows, places) if b > a + 1 or piece >= 0}
    assert found == {(x[a:b], vocabulary.texts.index(x[a:b])) for x in words for a in range(len(x)) for b in range(a + 1, len(x) + 1) if x[a:b] in vocabulary.texts}


def test_letter_runs():
    for text in ("", "Éa, b_c d1e", "x²y ½ Ⅷz ①", "日本 ٣ab", "a\u0301b ªº"):
        parted = "".join(x if x.isalpha() else " " for x in text)
        assert letter_runs(text) == parted.split()
