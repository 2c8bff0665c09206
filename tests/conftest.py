"""Shared fixtures: one local Spark session and the folder of generated tables."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="numflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("numflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def tables_small() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables_medium() -> str:
    return os.path.join(_data_root(), "sf0.01")


def normalise(value):
    """Comparable form of a cell: timestamps as UTC-naive, floats rounded, NaN as a marker."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, date):
        return value
    return value


def as_multiset(rows) -> list[tuple]:
    items = [tuple(normalise(v) for v in row) for row in rows]
    return sorted(items, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))
