"""Periods in which a state held, from rows that each say what held from some time on.

Neighbouring rows with equal states are one period. Rows are range-partitioned by
key and time, so a key with a large share of the rows spreads over many tasks.
Each task streams through its rows in Arrow batches and holds only the period that
is still open. What meets at the edges of partitions is settled from two rows of
each partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masterbridge.sources.sinks import publish_table, workspace


def _as_before(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Whether each row equals the one before it in some columns (NULL equals NULL)."""
    def same(column: pa.Array) -> pa.Array:
        now, before = column[1:], column[:-1]
        return pc.or_(pc.fill_null(pc.equal(now, before), False), pc.and_(pc.is_null(now), pc.is_null(before)))

    every = reduce(pc.and_, [same(rows[c].combine_chunks()) for c in columns])
    return np.concatenate([[False], every.to_numpy(zero_copy_only=False)]).astype(bool)


def _open_periods(keys: list[str], at: str, states: list[str]):
    """Merges equal neighbours of a sorted partition; `_until` is the next period's start where known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, held, first = TaskContext.get().partitionId(), None, True

        def done(rows: pa.Table, until: pa.Array, last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal first
            at_edge = np.arange(len(rows)) == (0 if first else -1)
            first = first and not len(rows)
            rows = (rows.append_column("_until", until).append_column("_part", pa.array(np.full(len(rows), part, np.int32)))
                    .append_column("_first", pa.array(at_edge)).append_column("_last", pa.array(np.full(len(rows), last))))
            yield from rows.combine_chunks().to_batches()

        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            rows = rows.take(np.flatnonzero(~_as_before(rows, keys + states)))
            followed = _as_before(rows, keys)[1:]
            yield from done(rows[:-1], pc.if_else(pa.array(followed), rows[at][1:], pa.scalar(None, rows[at].type)), False)
            held = rows[-1:]
        if held is not None:
            yield from done(held, pa.nulls(1, held.schema.field(at).type), True)

    return run


def periods(df: DataFrame, keys: list[str], at: str, partitions: int | None = None) -> DataFrame:
    """One row per lasting state of a key: `valid_from`, `valid_to` (the next state's
    start, NULL for the last), `is_current` (no next state) and the state.

    `df` has at most one row per key and time `at`; all its other columns are the state."""
    spark = df.sparkSession
    states = [c for c in df.columns if c not in [*keys, at]]
    order = [F.col(c).asc_nulls_first() for c in [*keys, at]]
    ranged = df.repartitionByRange(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    schema = T.StructType([*df.schema.fields, T.StructField("_until", df.schema[at].dataType), T.StructField("_part", T.IntegerType()),
                           T.StructField("_first", T.BooleanType()), T.StructField("_last", T.BooleanType())])
    found = publish_table(ranged.mapInArrow(_open_periods(keys, at, states), schema), workspace(spark, "periods"))

    # One row per partition from here on: its first and last period.
    edges = found.where("_first or _last").groupBy("_part").agg(
        *[F.max_by(F.struct(F.struct(*keys).alias("key"), F.struct(*keys, *states).alias("state"), F.col(at).alias("at"), F.col("_until").alias("until"),
                            F.col("_last").alias("alone")), flag).alias(name) for name, flag in (("first", "_first"), ("last", "_last"))])
    order = Window.orderBy("_part")
    edges = edges.withColumn("goes_on", F.coalesce(F.lag("last.state").over(order) == F.col("first.state"), F.lit(False)))
    # The next start that a partition knows of; none if it only goes on with the state before.
    start = F.when(~F.col("goes_on"), F.struct("first.key", "first.at")).when(~F.col("first.alone"), F.struct("first.key", F.col("first.until").alias("at")))
    following = F.first(start, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    edges = edges.withColumn("following", following).select(
        "_part", "goes_on", F.when(F.col("following.key") == F.col("last.key"), F.col("following.at")).alias("_after"))
    until = F.when(F.col("_last"), F.col("_after")).otherwise(F.col("_until"))
    return found.join(F.broadcast(edges), "_part").where(~(F.col("_first") & F.col("goes_on"))).select(
        *keys, F.col(at).alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"), *states)
