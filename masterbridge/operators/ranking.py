"""Best row per key, written as an aggregate.

`min_by` over a sort-key struct is a partial aggregate: every map task keeps
only its best row per key before the shuffle, so a key carrying a third of
the rows costs one row per task, not a third of the data in one task (a
row_number window would send the whole group to one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc(c: str | Column, nulls_last: bool = True) -> list[Column]:
    """Sort-key fields for an ascending column; NULL last unless asked otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    flag = col.isNull() if nulls_last else col.isNotNull()
    return [flag, col]


def sort_key(*parts: list[Column]) -> Column:
    fields = [f for part in parts for f in part]
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])


def best_per_key(df: DataFrame, keys: list[str], order: Column, count_as: str | None = None) -> DataFrame:
    """Keep, per key, the row with the smallest `order` (a sort_key struct).

    NULL keys form a group of their own. With `count_as`, also return how many
    input rows the key had.
    """
    payload = [c for c in df.columns if c not in keys]
    aggs = [F.min_by(F.struct(*payload), order).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_best.{c}").alias(c) for c in payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def newest_per_key(df: DataFrame, keys: list[str], recency: Column) -> DataFrame:
    """Keep, per key, the row with the greatest `recency` (NULL fields lowest).

    Of equally recent rows, the one with the greatest columns counts, in their
    order, so results are repeatable. The row is its own tie-break: the shuffle
    carries it once."""
    payload = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(recency.alias("_recency"), F.struct(*payload).alias("_row")))
    out = df.groupBy(*keys).agg(best.alias("_newest")).withColumn("_best", F.col("_newest._row"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in payload])
