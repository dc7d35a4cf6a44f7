"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``edges`` (columns ``a, b``); the root is the smallest node reached.

    Star contraction: every node links its neighbours to the smallest of them, first the larger
    neighbours and then the others, until nothing changes. A chain of n edges takes about log n rounds.
    Links already form stars in the end, so no step holds a component in one task.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        edges = _link(both, "b > a").distinct()  # larger neighbours
        edges = _link(edges, "true").distinct().checkpoint()
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _link(pairs: DataFrame, which: str) -> DataFrame:
    """Link each ``a`` and those of its neighbours ``b`` that ``which`` selects to the smallest of all."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = pairs.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).where("a <> b")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
