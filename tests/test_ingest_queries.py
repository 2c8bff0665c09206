"""Payload queries against a Python evaluation of every message, on the small and the odd tables."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from numflow.plans import ingestion
from tests.test_functions import oracle_parse

CLOCK = datetime(2024, 11, 25, 12, 34, 56, tzinfo=timezone.utc)


def _payloads(tables_dir: str) -> list[bytes | None]:
    return pq.read_table(os.path.join(tables_dir, "messages.parquet"), columns=["value"]).column(0).to_pylist()


def _text(raw: bytes | None) -> str | None:
    return None if raw is None else raw.decode("utf-8", errors="replace")


def _is_utf8(raw: bytes | None) -> bool:
    if raw is None:
        return True
    try:
        raw.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def test_type_numbers_matches_python(spark, tables):
    payloads = _payloads(tables)
    want = sorted((oracle_parse(_text(p)) for p in payloads), key=lambda v: (v is None, v or 0))
    got = sorted((r.number for r in ingestion.type_numbers(spark, tables).collect()), key=lambda v: (v is None, v or 0))
    assert got == want
    valid_text = sorted(_text(p) for p in payloads if _is_utf8(p) and p is not None)
    got_text = sorted(
        r.value for r in ingestion.decode_payload(spark, tables).collect() if r.value is not None and "�" not in r.value
    )
    assert [t for t in valid_text if "�" not in t] == got_text


def test_rejected_rows_and_their_shapes(spark, tables):
    payloads = _payloads(tables)
    rejected = sorted(
        (_text(p) for p in payloads if oracle_parse(_text(p)) is None and _is_utf8(p)),
        key=lambda v: (v is None, v or ""),
    )
    invalid = [r.value for r in ingestion.invalid_rows(spark, tables).collect()]
    assert sorted((v for v in invalid if v is None or "�" not in v), key=lambda v: (v is None, v or "")) == [
        v for v in rejected if v is None or "�" not in v
    ]
    assert len(invalid) == sum(1 for p in payloads if oracle_parse(_text(p)) is None)
    shaped = ingestion.shape_quarantine(spark, tables, CLOCK).collect()
    assert len(shaped) == len(invalid)
    assert {(r.ingestion_ts.replace(tzinfo=timezone.utc), r.ingestion_hour) for r in shaped} == {(CLOCK, "12")}
    stamped = ingestion.stamp_ingestion(spark, tables, CLOCK).collect()
    assert len(stamped) == len(payloads)
    assert {r.ingestion_ts.replace(tzinfo=timezone.utc) for r in stamped} == {CLOCK}
