"""The document operators on small tables, against plain restatements of what they compute.

All texts here, credentials included, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from numflow.llm import shingle_join
from numflow.llm.encoding import encoder, vocabulary_path
from numflow.llm.exact_copies import name_copies
from numflow.llm.language import VOCABULARY, identify_languages
from numflow.llm.language_model import score_documents
from numflow.llm.mixing import mix_sources, source_rates
from numflow.llm.packing import pack_documents
from numflow.llm.quality import judge_quality
from numflow.llm.secrets import scan_secrets
from numflow.llm.shingle_join import link_similar
from numflow.llm.storage import documents
from numflow.llm.token_counts import count_tokens
from numflow.llm.token_files import read_token_files, write_token_files
from numflow.session import BATCH_BYTES
from tests.conftest import as_multiset

BYTES = vocabulary_path("byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rate double, row string, copies int"


def _texts() -> list[str | None]:
    draw = random.Random(5)
    words = "the river of stone runs under an old bridge where nobody waits for rain or wind".split()
    prose = [" ".join(draw.choices(words, k=draw.randrange(3, 90))) for _ in range(30)]
    near = [prose[0] + " again and then some more words follow here", prose[0] + " again and then some more words follow there"]
    return [None, "", "  \n", "Hi", "a\tb", "a b", "a  b", *prose, *prose[:4], *near, "über  Maß\n\n x", "word " * 9000, "1234 !!"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, x, None if k % 9 == 0 else "en", None if k % 7 == 0 else f"s{k % 3}", 1, 0.5, "r", 3) for k, x in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def stored(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    docs.write.parquet(path)
    return spark.read.parquet(path)


OPERATORS = {
    "copies": name_copies,
    "similar": link_similar,
    "packing": lambda d: pack_documents(d, BYTES),
    "mixing": mix_sources,
    "secrets": scan_secrets,
    "quality": judge_quality,
    "scores": lambda d: score_documents(d, F.col("doc_id") % 7 == 2),
    "languages": lambda d: identify_languages(d, vocabulary_path(VOCABULARY)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_and_odd_tables(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []
    odd = [(None, None, None, None, None, None, None, None), (1, "a b c d e f", None, None, 1, 1.0, "", 1), (1, "a b c d e f", None, None, 1, 1.0, "", 1)]
    rows = OPERATORS[name](spark.createDataFrame(odd, SCHEMA)).collect()
    assert name == "mixing" or len(rows) == 3


def test_exact_copies(docs):
    groups: dict[str, list[int]] = {}
    for k, x in enumerate(_texts()):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", x or ""), []).append(k)
    wanted = [(k, min(v), len(v), k == min(v), hashlib.sha256(x.encode()).hexdigest()) for x, v in groups.items() for k in v]
    assert as_multiset(name_copies(docs, block_bytes=16).collect()) == as_multiset(wanted)


def test_similar_documents(docs):
    sets = []
    for x in _texts():
        words = (x or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))})
    least = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    least[a] = least[b] = min(least[a], least[b])
    wanted = [(k, len(x), least[k]) for k, x in enumerate(sets)]
    assert as_multiset(link_similar(docs).collect()) == as_multiset(wanted)


@pytest.mark.parametrize(("docs_each", "shingles_each"), [(4, 1 << 19), (256, 300)])
def test_similar_documents_in_sub_blocks(spark, monkeypatch, docs_each, shingles_each):
    """A large group of near copies and a chain of texts that leads away from it, cut into small sub-blocks."""
    monkeypatch.setattr(shingle_join, "BLOCK_DOCS", docs_each)
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", shingles_each)
    base = [f"w{k}" for k in range(60)]
    texts = [base[:k] + [f"x{k}"] + base[k + 1 :] for k in range(0, 60, 3)]
    texts += [base[k:] + [f"y{j}" for j in range(k)] for k in range(0, 40, 2)]
    texts += [[f"z{j}" for j in range(k, k + 50)] for k in range(0, 30, 7)]
    sets = [{tuple(x[k : k + 5]) for k in range(len(x) - 4)} for x in texts]
    least = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if 100 * len(one & other) >= 80 * len(one | other):
                    least[a] = least[b] = min(least[a], least[b])
    docs = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in link_similar(docs).collect()}
    assert got == dict(enumerate(least)) and len(set(least)) > 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_agrees_with_the_library(name):
    draw = random.Random(3)
    parts = ["a", " ", "  ", "\n", ".", "'s", "é", "ō", "1", "\xa0", "\x1c", "<|endoftext|>", "don't", "THE", "İ", "中", "-"]
    texts = [x or "" for x in _texts()] + ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(3000)]
    library = Tokenizer.from_file(vocabulary_path(name))
    for text, ids in zip(texts, encoder(vocabulary_path(name)).encode(texts)):
        assert memoryview(ids).cast("I").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def _ids(text: str | None, end: int, name: str = "byte_bpe_50k.json") -> bytes:
    return next(encoder(vocabulary_path(name)).encode([text])) + end.to_bytes(4, "little")


def test_packing_has_no_holes_and_keeps_all_ids(docs):
    texts, sequences = _texts(), {}
    for r in pack_documents(docs, BYTES, capacity=256).collect():
        ids = _ids(texts[r.doc_id], 0)[4 * r.start : 4 * (r.start + r.length)]
        assert zlib.crc32(ids) == r.ids_crc32 and len(ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 256
    total = sum(len(_ids(x, 0)) // 4 for x in texts)
    assert sum(n for x in sequences.values() for _, n in x) == total and len(sequences) <= -(-total // 256) + 1


def test_token_files_round_trip(spark, docs, tmp_path):
    write_token_files(docs, vocabulary_path("word_bpe_49k.json"), str(tmp_path / "ids"))
    wanted, start = [], 0
    for k, x in enumerate(_texts()):
        ids = _ids(x, 1, "word_bpe_49k.json")
        wanted.append((k, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert as_multiset(read_token_files(spark, str(tmp_path / "ids")).collect()) == as_multiset(wanted)


def test_token_counts_encode_each_text_once(spark, docs, tmp_path):
    cache = str(tmp_path / "cache")
    wanted = [(k, len((x or "").encode()), len(_ids(x, 0)) // 4 - 1) for k, x in enumerate(_texts())]
    for _ in range(2):
        got = count_tokens(docs, BYTES, cache).drop("over_limit").collect()
        assert as_multiset(got) == as_multiset(wanted)
        assert spark.read.parquet(cache).count() == len({x or "" for x in _texts()})


def test_secrets_of_one_owner_and_of_many(spark):
    sample, own = "AKIA" + "EXAMPLE7" * 2, "AKIA" + "Q7ZPL2MX" * 2
    rows = [(k, f"key {sample} é", f"owner{k}") for k in range(4)] + [(9, f"x {own} token = 'abcdefabcdef0123'", "owner1")]
    got = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert (got[0].n_access, got[0].n_live, got[0].n_copied, got[0].spans) == (1, 0, 1, "access:4:24")
    assert (got[9].n_assign, got[9].n_hex, got[9].n_live) == (1, 1, 3)
    assert got[9].base_sha256 == hashlib.sha256(got[9].spans.encode()).hexdigest()


def test_scores_beat_add_one_and_count_exactly(stored):
    tokens = {k: [*(x or "").lower().encode().split(), None] for k, x in enumerate(_texts())}
    counts = Counter(t for k, x in tokens.items() if k % 7 != 2 for t in x)
    total, rows = sum(counts.values()), score_documents(stored, F.col("doc_id") % 7 == 2).collect()
    for r in rows:
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), total)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_quality_limits_follow_each_source(spark):
    """Invented texts: prose without symbols, tables full of them, and some outliers of either source."""
    draw, words = random.Random(11), [f"w{k:04}" for k in range(5000)]

    def text(symbols: int, repeats: int = 0) -> str:
        lines = [" ".join(draw.sample(words, 10)) for _ in range(20 - repeats)]
        return "\n".join(lines + ["so on"] * repeats) + " " + "|" * symbols

    usual = [("prose", text(0)) for _ in range(300)] + [("tables", text(draw.randrange(180, 240))) for _ in range(300)]
    odd = [("prose", text(230)), ("prose", text(0, 11)), ("tables", text(900))]
    rows = [(k, x, "en", source) for k, (source, x) in enumerate(usual + odd)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == {600, 601, 602}


def test_quality_counts(spark):
    draw, texts = random.Random(3), _texts()
    texts += ["".join(draw.choices(["a", "b", " ", "\n", "| ", "<é>", "\t", " a b a\n"], k=draw.randrange(200))) for _ in range(60)]
    wanted = []
    for k, x in enumerate(texts):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", x or ""), [y for y in (x or "").split("\n") if y.strip(" \t\r\x0b\x0c")]
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({j + i for j, w in enumerate(windows) if w in often for i in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", x or ""))
        wanted.append((k, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed))
    rows = [(k, x, "en", "s") for k, x in enumerate(texts)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert as_multiset(judged.drop("kept").collect()) == as_multiset(wanted)


def test_base_secrets(spark):
    kinds = {
        "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"(AKIA[A-Z0-9]+)",
        "hex": r"([0-9a-f]+)",
    }
    least = {"assign": 12, "access": 18, "hex": 16}
    draw = random.Random(8)
    parts = ["Token", " = ", "apikey", "api_key", "'", ":", "AKIA", "Q7ZP" * 4, "0af9" * 4, "abc", " ", "é", "\n", "passwd=", "x" * 11, "."]
    texts = [*_texts(), *("".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(80))]
    wanted = []
    for k, x in enumerate(texts):
        found = [(kind, m) for kind, pattern in kinds.items() for m in re.finditer(pattern, x or "") if len(m[1]) >= least[kind]]
        spans = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in sorted(found, key=lambda f: (f[1].start(), list(kinds).index(f[0]))))
        counts = Counter(kind for kind, _ in found)
        wanted.append((k, *(counts[kind] for kind in kinds), hashlib.sha256(spans.encode()).hexdigest()))
    rows = spark.createDataFrame([(k, x, f"s{k % 3}") for k, x in enumerate(texts)], "doc_id long, text string, source string")
    got = scan_secrets(rows).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert as_multiset(got) == as_multiset(wanted)


def test_all_training_text_teaches_the_scores(spark, tmp_path):
    draw, words = random.Random(7), [f"word{k}" for k in range(500)]
    loose = [" ".join(draw.choices(words, k=150_000)) for _ in range(10)]
    fixed = [" ".join(words * 300) for _ in range(10)]
    rows = spark.createDataFrame(list(enumerate(loose + fixed)), "doc_id long, text string")
    scores = []
    for files in (1, 10):
        path = str(tmp_path / f"{files}.parquet")
        rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id").write.parquet(path)
        found = score_documents(spark.read.parquet(path), F.col("doc_id") % 10 == 2).collect()
        scores.append([r.score for r in sorted(found)])
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_mixture_reaches_its_weights(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "'some text' as text", "if(id % 4 = 0, 'a', 'b') as source")
    rates = {r.source: r.rate for r in source_rates(docs, {"a": 1, "b": 1}).collect()}
    assert rates == pytest.approx({"a": 2.0, "b": 2 / 3})
    counts = {r["source"]: r["count"] for r in mix_sources(docs, {"a": 1, "b": 1}).groupBy("source").count().collect()}
    assert counts["a"] == pytest.approx(10000, rel=0.05) and counts["b"] == pytest.approx(10000, rel=0.05)


def test_small_sources_reach_their_weights_too(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "'some text' as text", "if(id % 100 = 0, 'a', 'b') as source")
    copies = mix_sources(docs, {"a": 1, "b": 1}).where("source = 'a'").groupBy("doc_id").count()
    total, spread = copies.agg(F.sum("count"), F.variance("count")).first()
    assert total == pytest.approx(10000, rel=0.05) and spread == pytest.approx(50, rel=0.4)


def test_held_out_languages(spark, tables_medium):
    docs = spark.read.parquet(os.path.join(tables_medium, "documents.parquet"))
    found = identify_languages(docs, vocabulary_path(VOCABULARY)).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_texts_without_labels_are_kept(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify(spark, unlabelled, "").collect()
    assert sorted(r.doc_id for r in kept) == [k for k, x in enumerate(_texts()) if re.search("[a-zA-Z]", x or "")]


def test_pipeline_packs_every_kept_document(spark, tables_small):
    rows = corpus_pipeline.run(spark, tables_small).collect()
    assert rows and all(r.length > 0 for r in rows)


def test_long_texts_reach_workers_in_small_batches(spark, tmp_path):
    session = spark.newSession()
    session.range(400).selectExpr("id AS doc_id", "repeat('word ', 10000) AS text").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": pa.array([batch.num_rows]), "bytes": pa.array([batch.nbytes])})

    found = documents(session, str(tmp_path)).mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(x.rows for x in found) == 400
    # A batch may exceed its limit by the text that fills it.
    assert max(x.bytes for x in found) < 1 << 21

    session.conf.set(BATCH_BYTES, "12345678")
    documents(session, str(tmp_path))
    assert session.conf.get(BATCH_BYTES).startswith("12345678")
