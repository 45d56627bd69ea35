"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from scorelake.llm.common import stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node among them and itself.

    ``edges`` holds (a, b), b < a.  With ``larger_only`` a node sees all its
    neighbours and moves the larger ones; otherwise it sees the smaller ones and
    moves those and itself.  Minima are combined before the shuffle, and the join
    back can be split, so a node with very many neighbours needs no single task.
    """
    seen = edges.union(edges.select("b", "a").toDF("a", "b")) if larger_only else edges
    lowest = seen.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    moved = seen.join(lowest, "a")
    if larger_only:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b): the smallest node that
    it reaches.  Alternates two local steps that shrink every component to a star
    around its smallest node, a logarithmic number of rounds in practice; each
    round is stored.  Edges from a node to itself and NULLs are left out; no edges
    give no rows."""
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    digest = None
    while True:
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == digest or not after[0]:
            break
        digest = after
        now = stored(_to_smallest(_to_smallest(now, True), False), "edges")
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        now.select("b", "b")).distinct()
