"""Secret scan that tells live-looking credentials from widely copied examples.

Patterns alone cannot tell a leaked key from the sample key of a manual. The difference shows in the corpus: a
sample is copied by many owners, a live credential stays with its own. Every candidate's hash is counted by
the distinct owners and repositories that hold it, and each document learns how many of its candidates look
live. Candidates travel as hashes; the secrets themselves never leave the scan.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numflow.llm.storage import documents, written

#: Kinds in reporting order: pattern, group that holds the credential, and its least length.
PATTERNS = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Long strings of mixed letters and digits that no pattern names. They count as secrets only if a single owner
#: holds them.
OPAQUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{24,}"
#: A candidate that this many owners hold is an example, not a credential.
COPIED_OWNERS = 3

_FOUND = "doc_id long, owner string, repository string, base_sha256 string, spans array<struct<kind: int, start: int, stop: int, secret: binary>>"


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """One row per row of ``docs`` with its secrets.

    ``n_assign``, ``n_access`` and ``n_hex`` count the matches of each pattern. ``spans`` lists all findings as
    ``kind:start:end`` in code points, end exclusive, by start; ``base_sha256`` is the digest of this list for
    the patterns alone. ``n_live`` counts findings whose credential fewer than ``copied_owners`` owners hold,
    ``n_copied`` the others, and ``most_repositories`` the repositories that hold the most frequent one. A null
    or empty text has no findings. A null owner counts as one owner. Repeated rows are returned as they occur,
    an empty table gives no rows, and columns other than the named ones are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.col("text").cast("string").alias("text"),
    )
    found = written(texts.mapInArrow(_scan, _FOUND).withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    each = found.select("row", "owner", "repository", F.explode("spans").alias("span")).select("row", "owner", "repository", "span.*")
    held = each.groupBy("secret", "owner").agg(F.count_distinct("repository").alias("repositories"))
    held = written(held.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")), "secret-owners")
    judged = each.join(held, "secret").where((F.col("kind") < len(PATTERNS)) | (F.col("owners") == 1))
    live = F.col("owners") < copied_owners
    names = F.array(*[F.lit(x) for x in (*PATTERNS, "opaque")])
    shown = F.transform(F.sort_array(F.collect_list(F.struct("start", "kind", "stop"))), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"]))
    judged = judged.groupBy("row").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{name}") for k, name in enumerate(PATTERNS)],
        F.array_join(shown, ",").alias("spans"),
        F.count_if(live).alias("n_live"),
        F.count_if(~live).alias("n_copied"),
        F.max("repositories").alias("most_repositories"),
    )
    numbers = [f"n_{name}" for name in PATTERNS]
    return (
        found.select("row", "doc_id", "base_sha256")
        .join(judged, "row", "left")
        .na.fill(0, [*numbers, "n_live", "n_copied", "most_repositories"])
        .na.fill("", ["spans"])
        .select("doc_id", *numbers, "base_sha256", "spans", "n_live", "n_copied", "most_repositories")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the documents table; a document is a repository and its source the owner."""
    return scan_secrets(documents(spark, tables_dir))


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Findings of one text as (start, kind, end, credential), sorted; the last kind is the opaque strings."""
    spans = []
    for kind, (pattern, group, least) in enumerate(_COMPILED):
        spans += [(m.start(), kind, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    spans.sort()
    opaque, reach, k = [], 0, 0
    for m in _OPAQUE.finditer(text):
        while k < len(spans) and spans[k][0] < m.end():
            reach, k = max(reach, spans[k][2]), k + 1
        if reach <= m.start():
            opaque.append((m.start(), len(_COMPILED), m.end(), m[0]))
    return sorted(spans + opaque)


_COMPILED = [(re.compile(pattern), group, least) for pattern, group, least in PATTERNS.values()]
_OPAQUE = re.compile(OPAQUE)
_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("secret", pa.binary())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = list(PATTERNS)
    for batch in batches:
        digests, rows = [], []
        for text in batch.column("text"):
            spans = find_spans(text.as_py() or "")
            base = ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end, _ in spans if kind < len(kinds))
            digests.append(hashlib.sha256(base.encode()).hexdigest())
            rows.append([{"kind": k, "start": a, "stop": b, "secret": hashlib.sha256(x.encode()).digest()} for a, k, b, x in spans])
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("owner"), batch.column("repository"), pa.array(digests, pa.string()), pa.array(rows, pa.list_(_SPAN))],
            names=["doc_id", "owner", "repository", "base_sha256", "spans"],
        )
