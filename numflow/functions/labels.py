"""Series identity for scraped samples.

A series is a metric plus its labels with non-empty values. ``labels_text`` renders those labels as
``name=value`` sorted by name and joined by ``,``; together with the metric name it is the join,
grouping and window key of every series operator (map columns cannot be joined on or partition a window).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label columns of the samples table.
SAMPLE_LABELS = ("job", "instance", "area", "gc", "topic", "job_name", "task_name", "metric_type")


def present_labels(df: DataFrame, candidates: Iterable[str] = SAMPLE_LABELS) -> list[str]:
    """The label columns, out of ``candidates``, that the frame has."""
    cols = set(df.columns)
    return [c for c in candidates if c in cols]


def labels_text(labels: Sequence[str]) -> Column:
    """``name=value`` for every non-empty label, sorted by name, joined by ','; '' when none."""
    parts = [
        F.when(F.col(name) != "", F.concat(F.lit(f"{name}="), F.col(name)))
        for name in sorted(labels)
    ]
    return F.concat_ws(",", *parts) if parts else F.lit("")


def label_or_empty(name: str, labels: Sequence[str]) -> Column:
    """A label's value, a missing label (absent column or NULL) counting as ''."""
    if name not in labels:
        return F.lit("")
    return F.coalesce(F.col(name), F.lit(""))


def pairs_text(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """labels_text for labels whose names are computed: drop empty values, sort by name."""
    entries = F.array(
        *[F.struct(k.alias("name"), v.alias("value")) for k, v in pairs]
    )
    kept = F.filter(entries, lambda e: e["value"].isNotNull() & (e["value"] != ""))
    ordered = F.array_sort(kept)
    return F.array_join(
        F.transform(ordered, lambda e: F.concat(e["name"], F.lit("="), e["value"])), ","
    )
