"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numflow.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked vertex with its component's smallest vertex.

    ``links`` has the long columns ``a`` and ``b``; the result has one row ``(id, root)`` per vertex that
    occurs in a link between two different vertices. Links may repeat and point either way; a link with a
    null end is ignored.

    Each pass hangs every vertex under its smallest neighbour, follows these pointers to their roots and
    contracts the graph to the roots. Every pass removes all vertices but the local minima, so a few passes
    do. All steps are joins and minima over written tables; none gathers a component in one task.
    """
    edges = written(_between(links, F.col("a"), F.col("b")), "links")
    labels = None
    while not edges.isEmpty():
        roots = _roots(edges)
        if labels is None:
            labels = roots
        else:
            step = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
            moved = labels.join(step, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
            known = labels.select("id")
            labels = written(moved.unionByName(roots.join(known, "id", "left_anti")), "labels")
        upper = roots.select(F.col("id").alias("a"), F.col("root").alias("ra"))
        lower = roots.select(F.col("id").alias("b"), F.col("root").alias("rb"))
        renamed = edges.join(upper, "a", "left").join(lower, "b", "left")
        edges = written(_between(renamed, F.coalesce("ra", "a"), F.coalesce("rb", "b")), "links")
    if labels is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    tops = labels.select(F.col("root").alias("id"), "root").distinct()
    return labels.unionByName(tops.join(labels.select("id"), "id", "left_anti"))


def _between(links: DataFrame, one, other) -> DataFrame:
    """Distinct links with the larger end first, without loops."""
    ends = links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"), (one != other).alias("real"))
    return ends.where("real").select("a", "b").distinct()


def _roots(edges: DataFrame) -> DataFrame:
    """For each vertex with a smaller neighbour, where the pointers to smallest neighbours end."""
    roots = written(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root")), "roots")
    while True:
        above = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        jumped = roots.join(above, "root", "left")
        if jumped.where("next is not null").isEmpty():
            return roots
        roots = written(jumped.select("id", F.coalesce("next", "root").alias("root")), "roots")
