"""Changes between consecutive rows of ordered groups, without a group window.

A window partitioned by group sends each whole group to one task. Here the
rows are range-partitioned on (group, order), so a large group spreads over
many partitions; each partition is reduced to one partial row per group it
holds (Arrow batches, vectorised pandas); the partials, at most one per group
and partition, are then stitched in partition order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def _same(a: pd.Series, b: pd.Series) -> pd.Series:
    """Null-safe equality of two aligned series."""
    return (a == b) | (a.isna() & b.isna())


def _partials_schema(df: DataFrame, keys: list[str], value: str, order: list[str]) -> T.StructType:
    fields = [df.schema[k] for k in keys]
    vtype = df.schema[value].dataType
    otypes = [df.schema[o] for o in order]
    return T.StructType(
        fields
        + [T.StructField("_pid", T.IntegerType()), T.StructField("_rows", T.LongType()),
           T.StructField("_changes", T.LongType()), T.StructField("_flags", T.LongType()),
           T.StructField("_first", vtype),
           T.StructField("_last", vtype)]
        + [T.StructField(f"_last_{o.name}", o.dataType) for o in otypes]
    )


def _reduce_partition(keys: list[str], value: str, order: list[str], flag):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carry: dict | None = None
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            same_group = pd.Series(True, index=pdf.index)
            for k in keys:
                same_group &= _same(pdf[k], pdf[k].shift())
            same_group.iloc[0] = False
            gid = (~same_group).cumsum()
            changed = same_group & ~_same(pdf[value], pdf[value].shift())
            flagged = (pdf[value] == flag).fillna(False) if flag is not None else pd.Series(False, index=pdf.index)
            pdf = pdf.assign(_gid=gid, _chg=changed.astype("int64"), _flg=flagged.astype("int64"))
            grouped = pdf.groupby("_gid", sort=False)
            parts = grouped.agg(_rows=("_chg", "size"), _changes=("_chg", "sum"),
                                _flags=("_flg", "sum")).reset_index(drop=True)
            # First and last rows taken by position (pandas "first" skips NULLs).
            firsts = grouped.head(1).reset_index(drop=True)
            lasts = grouped.tail(1).reset_index(drop=True)
            parts["_first"] = firsts[value].values
            parts["_last"] = lasts[value].values
            for k in keys:
                parts[k] = firsts[k].values
            for o in order:
                parts[f"_last_{o}"] = lasts[o].values
            records = parts.to_dict("records")
            if carry is not None:
                head = records[0]
                if all(_eq(carry[k], head[k]) for k in keys):
                    head["_rows"] += carry["_rows"]
                    head["_flags"] += carry["_flags"]
                    head["_changes"] += carry["_changes"] + (0 if _eq(carry["_last"], head["_first"]) else 1)
                    head["_first"] = carry["_first"]
                else:
                    yield _frame([carry], pid)
            carry = records[-1]
            if len(records) > 1:
                yield _frame(records[:-1], pid)
        if carry is not None:
            yield _frame([carry], pid)

    return run


def _eq(a, b) -> bool:
    return (pd.isna(a) and pd.isna(b)) if (pd.isna(a) or pd.isna(b)) else a == b


def _frame(records: list[dict], pid: int) -> pd.DataFrame:
    out = pd.DataFrame.from_records(records)
    out["_pid"] = pid
    return out


def consecutive_changes(df: DataFrame, keys: list[str], order: list[str], value: str,
                        flag=None, partitions: int | None = None) -> DataFrame:
    """Per group: rows, rows whose `value` equals `flag`, number of consecutive
    pairs (by `order`) whose `value` differs (NULL equals NULL), and the value
    and order columns of the last row.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + [F.col(o).asc_nulls_first() for o in order]
    ranged = df.select(*keys, *order, value).repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    schema = _partials_schema(df, keys, value, order)
    cols = [f.name for f in schema.fields]
    partials = ranged.mapInPandas(
        lambda it: (p[cols] for p in _reduce_partition(keys, value, order, flag)(it)), schema)
    w = Window.partitionBy(*keys).orderBy("_pid")
    stitched = partials.select(
        "*",
        F.lag("_last").over(w).alias("_prev_last"),
        F.lag("_pid").over(w).alias("_prev_pid"),
    ).withColumn(
        "_boundary",
        F.when(F.col("_prev_pid").isNotNull() & ~F.col("_prev_last").eqNullSafe(F.col("_first")), 1).otherwise(0),
    )
    return stitched.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_flags").alias("flagged"),
        (F.sum("_changes") + F.sum("_boundary")).alias("changes"),
        F.max_by(F.struct(F.col("_last").alias("value"), *[F.col(f"_last_{o}").alias(o) for o in order]),
                 F.col("_pid")).alias("last"),
    )
