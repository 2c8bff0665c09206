"""Column functions: payload typing, French spelling and UTC clock arithmetic."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from numflow.functions.clock import bucket_start, pad_hour, utc_date, utc_hour_label
from numflow.functions.french import spell_french
from numflow.functions.payload import parse_number

# Known spellings, a few per rule.
SPELLING_CASES = {
    0: "zéro", 1: "un", 9: "neuf",
    10: "dix", 13: "treize", 16: "seize",
    20: "vingt", 21: "vingt-et-un", 25: "vingt-cinq", 30: "trente", 37: "trente-sept",
    70: "septante", 71: "soixante-et-onze", 79: "soixante-dix-neuf",
    80: "huitante", 85: "quatre-vingt-cinq", 90: "nonante", 91: "quatre-vingt-onze",
    99: "quatre-vingt-dix-neuf",
    100: "cent", 101: "cent-un", 200: "deux-cents", 253: "deux-cent-cinquante-trois",
    999: "neuf-cent-quatre-vingt-dix-neuf",
    1000: "mille", 2000: "deux-mille", 2023: "deux-mille-vingt-trois",
    9999: "neuf-mille-neuf-cent-quatre-vingt-dix-neuf",
}
# Further cases worked out from the rules.
DERIVED_CASES = {
    17: "dix-sept", 61: "soixante-et-un", 72: "soixante-douze", 81: "quatre-vingt-un",
    170: "cent-septante", 180: "cent-huitante", 201: "deux-cent-un",
    1001: "mille-un", 1100: "mille-cent", 1200: "mille-deux-cents", 9090: "neuf-mille-nonante",
}


def oracle_spelling(n):
    """Recursive statement of the spelling rules, written independently of the library."""
    if n is None or n < 0 or n > 9999:
        return None
    small = ("zéro un deux trois quatre cinq six sept huit neuf dix onze douze treize quatorze "
             "quinze seize").split()
    tens = {1: "dix", 2: "vingt", 3: "trente", 4: "quarante", 5: "cinquante", 6: "soixante"}
    if n <= 16:
        return small[n]
    if n < 70:
        t, u = divmod(n, 10)
        if u == 0:
            return tens[t]
        return tens[t] + ("-et-un" if u == 1 else "-" + oracle_spelling(u))
    if n == 70:
        return "septante"
    if n == 71:
        return "soixante-et-onze"
    if n < 80:
        return "soixante-" + oracle_spelling(n - 60)
    if n == 80:
        return "huitante"
    if n == 90:
        return "nonante"
    if n < 100:
        return "quatre-vingt-" + oracle_spelling(n - 80)
    if n < 200:
        rest = n - 100
        return "cent" + ("" if rest == 0 else "-" + oracle_spelling(rest))
    if n < 1000:
        h, rest = divmod(n, 100)
        if rest == 0:
            return oracle_spelling(h) + "-cents"
        return oracle_spelling(h) + "-cent-" + oracle_spelling(rest)
    t, rest = divmod(n, 1000)
    head = "mille" if t == 1 else oracle_spelling(t) + "-mille"
    return head + ("" if rest == 0 else "-" + oracle_spelling(rest))


def test_spelling_cases(spark):
    cases = {**SPELLING_CASES, **DERIVED_CASES}
    df = spark.createDataFrame([(k,) for k in cases], "n int")
    got = {r.n: r.s for r in df.select("n", spell_french("n").alias("s")).collect()}
    assert got == cases


def test_spelling_whole_domain_and_outside(spark):
    df = spark.range(-50, 10050).select(F.col("id").cast("int").alias("n"))
    df = df.union(spark.createDataFrame([(None,), (-2147483648,), (2147483647,)], "n int"))
    got = df.select("n", spell_french("n").alias("s")).collect()
    mismatches = [(r.n, r.s) for r in got if r.s != oracle_spelling(r.n)]
    assert mismatches == []
    assert len(got) == 10103


# Payloads and their expected values under the ingest rule.
PAYLOAD_CASES = [
    ("7", 7), ("007", 7), ("+5", 5), ("-3", -3), (" 42 ", 42), ("\t8\n", 8),
    ("3.9", 3), ("-3.9", -3), ("5.", 5), (".5", 0), (".", 0), ("-.", 0),
    ("2147483647", 2147483647), ("2147483647.9", 2147483647), ("-2147483648", -2147483648),
    ("2147483648", None), ("1e3", None), ("0x1F", None), ("1_000", None), ("1,000", None),
    ("1 2", None), ("1.2.3", None), ("12abc", None), ("abc", None), ("+", None), ("٣", None),
    ("１２", None), ("", None), (None, None), ("\x7f12\x00", 12), ("-", None), ("..", None),
    ('{"n": 5}', None), ("-0", 0), ("+.9", 0), ("0" * 5000 + "12", 12), ("9" * 5000, None),
]


def test_payload_cases(spark):
    df = spark.createDataFrame(PAYLOAD_CASES, "value string, expected int")
    bad = df.where(~parse_number("value").eqNullSafe(F.col("expected"))).collect()
    assert bad == []


_RULE = re.compile(r"[\x00-\x20\x7f]*([+-]?)([0-9]*)(?:\.([0-9]*))?[\x00-\x20\x7f]*")


def oracle_parse(text):
    if text is None:
        return None
    m = _RULE.fullmatch(text)
    if not m or (m.group(2) == "" and m.group(3) is None):
        return None
    value = int(m.group(1) + (m.group(2) or "0"))
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.text(alphabet=st.sampled_from(list("0123456789+-. \t\n\x00\x7fe,x٣a")), max_size=14),
        min_size=1,
        max_size=60,
    )
)
def test_payload_rule_matches_oracle(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "value string")
    got = [r.n for r in df.select(parse_number("value").alias("n")).collect()]
    assert got == [oracle_parse(p) for p in payloads]


def test_clock_is_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = datetime(2024, 11, 25, 23, 30, tzinfo=timezone.utc)
        row = (
            spark.createDataFrame([(ts,)], "ts timestamp")
            .select(
                utc_date("ts").alias("d"),
                utc_hour_label("ts").alias("h"),
                F.unix_seconds(bucket_start("ts", 3600)).alias("b"),
            )
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert str(row.d) == "2024-11-25"
    assert row.h == "23"
    assert row.b == int(datetime(2024, 11, 25, 23, tzinfo=timezone.utc).timestamp())


def test_pad_hour():
    assert pad_hour("7") == "07"
    assert pad_hour("07") == "07"
    assert pad_hour(12) == "12"


def test_strict_spelling_fails_outside_the_domain(spark):
    import pytest

    ok = spark.createDataFrame([(5,), (None,)], "n int").select(spell_french("n", strict=True).alias("s"))
    assert sorted(r.s or "" for r in ok.collect()) == ["", "cinq"]
    bad = spark.createDataFrame([(10000,)], "n int").select(spell_french("n", strict=True).alias("s"))
    with pytest.raises(Exception, match="no French spelling for 10000"):
        bad.collect()


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.text(alphabet=st.sampled_from(list("0123456789+-. \t\n\r\x00\x01\x1f\x7f")), max_size=16),
        min_size=1,
        max_size=80,
    )
)
def test_payload_rule_matches_the_lenient_cast(spark, payloads):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(p,) for p in payloads], "value string")
        rows = df.select(parse_number("value").alias("mine"), F.col("value").cast("int").alias("cast")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert [r.mine for r in rows] == [r.cast for r in rows]
