"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterbridge.llm.common import stored


def connected_components(edges: DataFrame, stored: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """`id` and `component` (the smallest id reachable) of every node that has
    an edge to another one. `edges` has columns `a` and `b` of type long.

    Each round links a node's greater neighbours to its smallest one, then the
    same for the smaller ones; paths shrink to stars in a logarithmic number of
    rounds. Every round is stored, so none is computed twice."""
    stars = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = now
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = stored(small.union(least).distinct(), "edges")
