"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import stored


def _towards_minimum(edges: DataFrame, keep_self: bool) -> DataFrame:
    """Link the ``b`` of every edge to the smallest node next to its ``a``."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if keep_self:
        moved = moved.union(least.select("a", F.col("m").alias("b")))
    return moved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for links ``(a, b)``.

    Alternates two steps until nothing changes: first each node's larger neighbours, then
    its smaller ones, are linked to the smallest node near it. Every step keeps the
    components and at most the number of links, and the number of rounds grows with the
    logarithm of the longest path, so no component is ever gathered in one place. Nodes
    without links to others are not returned.
    """
    links = links.select("a", "b").filter("a != b")
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = F.struct(F.count("*").alias("n"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0)).alias("sum"))
    before = edges.select(mark.alias("m")).first().m
    while before.n:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_minimum(both, False).filter("a > b").distinct()
        small = _towards_minimum(large, True).filter("a > b").distinct()
        edges = stored(small, "links")
        after = edges.select(mark.alias("m")).first().m
        if after == before:
            break
        before = after
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
