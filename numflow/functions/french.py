"""French spelling of integers 0-9999 with the project's regional forms, as a native column expression.

Words are lower case and joined by hyphens. 70, 80 and 90 are ``septante``, ``huitante`` and ``nonante``,
while 71-79 keep ``soixante-…`` and 81-89, 91-99 keep ``quatre-vingt-…`` (without ``et``). Hundreds take a
plural ``cents`` only when nothing follows within the hundreds; ``mille`` never does. Anything outside
0-9999, and NULL, spells as NULL, so a job never fails on a value.

The spelling of 0-99 is built once in Python from the rules below and shipped as a literal array; the
column expression only splits a number into thousands, hundreds and the last two digits.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words for 0-16, in order.
UNITS_AND_TEENS = [
    "zéro", "un", "deux", "trois", "quatre", "cinq", "six", "sept", "huit", "neuf",
    "dix", "onze", "douze", "treize", "quatorze", "quinze", "seize",
]
# Tens words for 10, 20, ..., 60.
TENS = ["dix", "vingt", "trente", "quarante", "cinquante", "soixante"]
# Regional words for exactly 70, 80 and 90.
ROUND_REGIONAL = {70: "septante", 80: "huitante", 90: "nonante"}


@lru_cache(maxsize=1)
def below_hundred() -> tuple[str, ...]:
    """Spelling of 0-99, derived from the rules in the module docstring."""
    words: list[str] = []
    for n in range(100):
        if n <= 16:
            words.append(UNITS_AND_TEENS[n])
        elif n < 70:
            tens, unit = divmod(n, 10)
            head = TENS[tens - 1]
            if unit == 0:
                words.append(head)
            elif unit == 1:
                words.append(f"{head}-et-un")
            else:
                words.append(f"{head}-{words[unit]}")
        elif n in ROUND_REGIONAL:
            words.append(ROUND_REGIONAL[n])
        elif n == 71:
            words.append("soixante-et-onze")
        elif n < 80:
            words.append(f"soixante-{words[n - 60]}")
        else:
            words.append(f"quatre-vingt-{words[n - 80]}")
    return tuple(words)


def spell_french(number: Column | str, strict: bool = False) -> Column:
    """French spelling of an integer column; NULL outside 0-9999.

    With ``strict`` a non-NULL value outside 0-9999 fails the query instead (``raise_error``), for jobs
    that must not let an unspellable number through silently.
    """
    n = F.col(number) if isinstance(number, str) else number
    n = n.cast("int")
    words = F.array(*[F.lit(w) for w in below_hundred()])
    thousands = F.floor(n / 1000).cast("int")
    hundreds = F.floor(n / 100).cast("int") % 10
    tail = n % 100
    thousands_part = (
        F.when(thousands == 1, F.lit("mille"))
        .when(thousands > 1, F.concat(F.get(words, thousands), F.lit("-mille")))
    )
    hundreds_part = (
        F.when(hundreds == 1, F.lit("cent"))
        .when(
            hundreds > 1,
            F.concat(
                F.get(words, hundreds),
                F.lit("-cent"),
                F.when(tail == 0, F.lit("s")).otherwise(F.lit("")),
            ),
        )
    )
    tail_part = F.when((tail > 0) | (n == 0), F.get(words, tail))
    spelled = F.when(n.between(0, 9999), F.concat_ws("-", thousands_part, hundreds_part, tail_part))
    if strict:
        failure = F.raise_error(F.concat(F.lit("no French spelling for "), n.cast("string")))
        return F.when(n.isNull() | n.between(0, 9999), spelled).otherwise(failure.cast("string"))
    return spelled
