"""Spelling variants, token alignment, toxicity and coded token ids on small inputs, against plain restatements.

All texts here, insults and damaged spellings included, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from numflow.llm import alignment, spelling
from numflow.llm.alignment import align_tokens, token_index, token_pairs
from numflow.llm.encoding import vocabulary_path
from numflow.llm.range_coder import BLOCK_IDS, Chunk, decode_blocks, decode_ids, encode_ids
from numflow.llm.spelling import spelling_variants
from numflow.llm.toxicity import Restorer, labelled_texts, letter_costs, toxicity_scores
from tests.conftest import as_multiset

BYTES, PIECES = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, word string, part int, n long, toxic string"
ODD = [(None, None, None, None, None, None), (1, "", "x", 1, 1, ""), (1, "a b c", None, 1, 1, ""), (1, "a b c", None, 1, 1, "")]


def _table(spark, texts):
    return spark.createDataFrame([(k, x, "w", 0, 1, "t") for k, x in enumerate(texts)], SCHEMA).repartition(3)


# Spelling variants


def _damaged_texts() -> list[str | None]:
    draw = random.Random(11)
    words = ["harbour", "lantern", "meadowlark", "thunder", "Thunders", "garçonnes", "xxxxxxxx", "éèêëàâîï", "q" * 300]
    texts: list[str | None] = [None, "", "short words only", "12345 67890"]
    for _ in range(60):
        chosen = draw.choices(words, weights=[40, 30, 9, 30, 3, 5, 2, 2, 1], k=20)
        for k in range(len(chosen)):
            if draw.random() < 0.2:
                place, letter = draw.randrange(len(chosen[k])), draw.choice("aeëx")
                tail = chosen[k][place + draw.randrange(2) :]
                chosen[k] = chosen[k][:place] + draw.choice(["", letter]) + tail
        texts.append(draw.choice([" ", "-", "3"]).join(chosen))
    return texts


def _variants(texts: list[str | None], ratio: int = 10) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for x in texts for w in re.findall("[A-Za-z\xc0-\xff]+", x or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = sorted((a, b), key=len, reverse=True)
        return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))

    neighbours = {w: sorted((v for v in words if near(w, v)), key=lambda v: (-words[v], v)) for w in words}
    forms = {w: v[0] for w, v in neighbours.items() if v and words[v[0]] >= ratio * words[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return [(w, forms.get(w), root(w), n, len(neighbours[w]), words.get(forms.get(w))) for w, n in words.items()]


@pytest.mark.parametrize("filter_bytes", [1 << 26, 64])
def test_spelling_variants(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)
    wanted = _variants(_damaged_texts(), ratio=3)
    assert sum(form is not None for _, form, *_ in wanted) > 5
    assert as_multiset(spelling_variants(_table(spark, _damaged_texts()), ratio=3).collect()) == as_multiset(wanted)


def test_forms_are_followed_to_the_root(spark):
    chain = {"lantern": 400, "lanterm": 20, "lantemm": 2}
    got = spelling_variants(_table(spark, [" ".join([word] * n) for word, n in chain.items()])).collect()
    assert {(r.word, r.form, r.root) for r in got} == {
        ("lantern", None, "lantern"), ("lanterm", "lantern", "lantern"), ("lantemm", "lanterm", "lantern")
    }


def test_spelling_variants_of_empty_and_odd_tables(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
    assert spelling_variants(spark.createDataFrame(ODD, SCHEMA)).collect() == []


# Token alignment


def _mixed_texts() -> list[str | None]:
    draw = random.Random(4)
    parts = ["the river", " ", "  ", "\n", "Übermaß", "don't", "1234", "中文", "ﬁ", "<|endoftext|>", "</s>", "<s>", "🙂", "\t", ".", "▁", "\x00"]
    return [None, "", " ", "a", *("".join(draw.choices(parts, k=draw.randrange(1, 60))) for _ in range(80)), "one two " * 9000]


def _aligned(texts: list[str | None]) -> tuple[list[tuple], Counter, Counter]:
    first, second = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    seen = [x for x in range(256) if 33 <= x < 127 or 161 <= x < 173 or x >= 174]
    letters = {chr(x): x for x in seen} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in seen)}
    links, groups, sizes = {}, {}, {}
    for k, text in enumerate(texts):
        raw = (" " + (text or "")).encode()
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[x] for x in token) for token in a.tokens] if a else []
        pieces = [second.id_to_piece(x) for x in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            links[k], groups[k], sizes[k] = [], "", (0, 0)
            continue
        links[k], parts, ends = [], [], {}
        place, j, done_a, done_b = 0, 0, 0, 0
        for i, token in enumerate(a_bytes):
            place += len(token)
            ends[place] = i
        place = 0
        for j, token in enumerate(b_bytes):
            place += len(token)
            if place in ends:
                i = ends[place]
                links[k].append((a.ids[i], b[j]))
                parts.append(",".join(map(str, a.ids[done_a : i + 1])) + "|" + ",".join(map(str, b[done_b : j + 1])))
                done_a, done_b = i + 1, j + 1
        groups[k], sizes[k] = hashlib.sha256(";".join(parts).encode()).hexdigest(), (len(a.ids), len(b))
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    holders = Counter(pair for pairs in links.values() for pair in set(pairs))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = [
        (k, *sizes[k], len(pairs), len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs), groups[k])
        for k, pairs in links.items()
    ]
    return rows, counts, holders


@pytest.mark.parametrize("lot_blocks", [256, 1])
def test_token_alignment(spark, monkeypatch, lot_blocks):
    monkeypatch.setattr(alignment, "LOT_BLOCKS", lot_blocks)
    wanted, counts, holders = _aligned(_mixed_texts())
    docs = _table(spark, _mixed_texts())
    assert as_multiset(align_tokens(docs, BYTES, PIECES).collect()) == as_multiset(wanted)
    pairs = token_pairs(token_index(docs, BYTES, PIECES)).collect()
    assert as_multiset(pairs) == as_multiset((*pair, n, holders[pair]) for pair, n in counts.items())


def test_token_alignment_of_empty_and_odd_tables(spark):
    assert align_tokens(spark.createDataFrame([], SCHEMA), BYTES, PIECES).collect() == []
    rows = align_tokens(spark.createDataFrame(ODD, SCHEMA), BYTES, PIECES).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.n_links) for r in rows) == [(0, 0, 0), (1, 0, 0), (1, 3, 3), (1, 3, 3)]


# Toxicity


@pytest.fixture(scope="module")
def comments(spark):
    draw = random.Random(2)
    plain = "the river of stone runs under an old bridge where nobody waits for rain or wind and the moon is idle".split()
    rows = []
    for k in range(300):
        words = draw.choices(plain, k=draw.randrange(5, 40))
        if k % 5 == 0:
            words[draw.randrange(5)] = draw.choice(["idiot", "moron"])
        rows.append((k, " ".join(words), None, k % 7, 1, str(int(k % 5 == 0))))
    return spark.createDataFrame(rows, SCHEMA)


def test_disguised_words_are_restored(comments):
    restorer = Restorer(letter_costs(comments))
    for written in ("1d10t", "i d i o t", "i.d.i.o.t", "idiooot", "id!ot", "i  d  i  o  t"):
        assert restorer.restore(f"the {written} waits") == "the idiot waits"
    for plain in ("the old bridge!", "rain 2024, 3.5", "", "1 2 3 4", "wind $$ rain"):
        assert restorer.restore(plain) == plain
    assert len(restorer.restore("1d10t" * 5000)) == 25000


def test_toxic_texts_are_found_through_their_disguise(spark, comments):
    lessons = comments.selectExpr("text", "int(toxic) toxic")
    said = ["you moron", "the m0r0n waits", "an i d i o t", "IDIOOOT!", "the moon is idle", "an old bridge", "", None]
    rows = sorted(toxicity_scores(_table(spark, said), lessons).collect())
    assert [r.predicted for r in rows] == [1, 1, 1, 1, 0, 0, 0, 0]
    assert all(0 <= r.score <= 1 for r in rows)


def test_labels_are_thinned_out_evenly(comments):
    labels = comments.selectExpr("doc_id", "int(toxic) toxic")
    assert labelled_texts(comments, labels).count() == 300
    assert 60 < labelled_texts(comments, labels, most=100).count() < 140


def test_toxicity_of_empty_and_odd_tables(spark, comments):
    lessons = comments.selectExpr("text", "int(toxic) toxic")
    assert toxicity_scores(spark.createDataFrame([], SCHEMA), lessons).collect() == []
    odd = spark.createDataFrame(ODD, SCHEMA)
    assert len(toxicity_scores(odd, lessons).collect()) == 4
    assert {r.score for r in toxicity_scores(odd, lessons.where("false")).collect()} == {0.5}


@pytest.mark.parametrize("ids", [[], [7], [0] * 5000, [2**31 - 1, 0] * 3000, list(range(5000)), [k * k % 97 for k in range(9001)]])
def test_coded_ids_come_back(ids):
    assert decode_ids(encode_ids(np.array(ids, dtype=np.uint32))).tolist() == ids


def test_damaged_block_leaves_the_others_readable():
    ids = np.random.default_rng(3).zipf(1.3, 5 * BLOCK_IDS + 10).clip(0, 40000).astype(np.uint32)
    chunk = encode_ids(ids)
    assert sum(map(len, chunk.codes)) < 1.5 * len(ids)
    for damaged in (chunk.codes[2][:50] + b"??" + chunk.codes[2][52:], b""):
        codes = [*chunk.codes[:2], damaged, *chunk.codes[3:]]
        parts = decode_blocks(Chunk(chunk.size, chunk.checksums, codes))
        assert [k for k, part in enumerate(parts) if part is None] == [2]
        assert parts[3].tolist() == ids[3 * BLOCK_IDS : 4 * BLOCK_IDS].tolist()
        with pytest.raises(ValueError, match="block 2"):
            decode_ids(Chunk(chunk.size, chunk.checksums, codes))
    alone = decode_blocks(Chunk(BLOCK_IDS, chunk.checksums[4:5], chunk.codes[4:5]))[0]
    assert alone.tolist() == ids[4 * BLOCK_IDS : 5 * BLOCK_IDS].tolist()
