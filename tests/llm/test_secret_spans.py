"""Findings of secret scans in texts full of them. All credentials are made up for the test."""

from __future__ import annotations

import random

import pytest

from numflow.llm.secrets import _COMPILED, _OPAQUE, find_spans

PARTS = [
    "password = hunter2hunter2xyz", "token: ", "AKIA" + "ABCDEFGH12345678", "0123456789abcdef" * 2, "deadbeefdeadbeef", "api_key='",
    "qL7fZ2xW9vB4nM1kR8tY5uP3sD6gH0jC", "Zm9vYmFyQmF6UXV4MTIzNDU2Nzg5MEFCQ0RFRg==", "words", " ", "\n", ".", "=",
]


@pytest.mark.parametrize("seed", range(40))
def test_opaque_strings_never_overlap_other_findings(seed):
    text = "".join(random.Random(seed).choices(PARTS, k=120))
    base = [(m.start(), kind, m.end(), m[group]) for kind, (pattern, group, least) in enumerate(_COMPILED) for m in pattern.finditer(text) if len(m[group]) >= least]
    free = [m for m in _OPAQUE.finditer(text) if all(end <= m.start() or m.end() <= start for start, _, end, _ in base)]
    assert find_spans(text) == sorted(base + [(m.start(), len(_COMPILED), m.end(), m[0]) for m in free])


def test_some_opaque_strings_are_found():
    assert [kind for _, kind, _, _ in find_spans("\n".join(PARTS))].count(len(_COMPILED)) >= 1
