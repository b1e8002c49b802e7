"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.storage import cut_lineage


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge's node ``a`` with the smallest of its neighbours and itself as ``least``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has an edge.

    ``edges`` has two columns of one orderable type; direction, repeats, loops and nulls do not
    matter. Every round ties each node's larger neighbours, then its smaller ones, to the
    smallest node next to it, so distances shrink by a factor; it ends when nothing changes.
    Groups are only aggregated, never gathered.

    Returns ``node`` and ``component``.
    """
    a, b = edges.columns
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    nodes = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    current, before = nodes.where("a != b"), None
    while True:
        both = current.union(current.select("b", "a"))
        down = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = _to_smallest(down.where("a != b").distinct())
        current = cut_lineage(tied.select("b", "least").union(tied.select("a", "least"))
                              .toDF("a", "b").where("a != b").distinct(), "edges")
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    labels = current.groupBy("a").agg(F.min("b").alias("least"))
    known = nodes.select("a").union(nodes.select("b")).distinct()
    return known.join(labels, "a", "left").select(F.col("a").alias("node"), F.coalesce("least", "a").alias("component"))
