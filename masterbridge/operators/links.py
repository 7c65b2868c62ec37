"""Groups of things that are linked with each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterbridge.operators.joins import lookup_join
from masterbridge.sources.sinks import publish_table, workspace


def linked_groups(links: DataFrame) -> DataFrame:
    """`id` and `group` (the smallest id reachable) for every id with a link to
    another one. `links` has columns `a` and `b`; direction and repeats don't matter.

    In each round, every id passes its smallest neighbour on, first to its greater
    neighbours, then to the others. Long chains shrink to stars around the smallest id
    in a logarithmic number of rounds. Only minima are aggregated, and ids with very many
    links are split by the join, so none of them gathers its neighbours in one task."""
    folder = workspace(links.sparkSession, "links")
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, before = publish_table(stars.distinct(), folder), None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        passed = lookup_join(both.where("b > a"), least, "a", "inner").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = passed.groupBy("a").agg(F.min("b").alias("least"))
        rest = lookup_join(passed, least, "a", "inner").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = publish_table(rest.union(least).distinct(), folder)
    members = stars.select(F.col("a").alias("id"), F.col("b").alias("group"))
    return members.union(stars.select("b", "b").distinct())
