"""Payload decoding and the ingest rule that types a payload as a 32-bit integer.

The rule: trim leading and trailing characters of code 0-32 or 127, allow one sign, then digits with
an optional fraction that is discarded. ``"."`` alone is 0. The value is the signed integer part and
anything outside 32 bits is rejected. Every other payload, NULL and empty included, types as NULL.

It is one regular expression plus ``try_cast``, so it stays inside whole-stage codegen, never raises
under ANSI mode and behaves the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trim class, optional sign, then at least one digit or '.', integer digits, optional fraction.
ACCEPTED_PAYLOAD = (
    r"\A[\x00-\x20\x7F]*(?<sign>[+-]?)(?=[0-9.])(?<digits>[0-9]*)(?:\.[0-9]*)?[\x00-\x20\x7F]*\z"
)
# A matched payload is rewritten to sign, a guard zero (so "." and "-." read as 0) and the digits.
_NORMALISED = "${sign}0${digits}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: Column | str = "value") -> Column:
    """Payload bytes as UTF-8 text, otherwise unchanged; NULL stays NULL, empty gives ''."""
    return _col(value).cast("string")


def parse_number(text: Column | str) -> Column:
    """Type payload text with the ingest rule; NULL when the payload is rejected."""
    text = _col(text)
    return F.when(
        text.rlike(ACCEPTED_PAYLOAD),
        F.regexp_replace(text, ACCEPTED_PAYLOAD, _NORMALISED).try_cast("int"),
    )
