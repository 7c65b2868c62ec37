"""Data-quality checks as aggregate expressions.

Every row-level check is an aggregate Column, so all checks on one table can
be fused into a single `agg` and computed in one scan with partial
aggregation. Schema checks read only the schema.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterbridge.functions.casts import micros_between
from masterbridge.functions.text import _col, is_blank, like_any


def find_column(df: DataFrame, name: str) -> str | None:
    """The column whose name equals `name` ignoring case, if any."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def column_exists(df: DataFrame, name: str) -> bool:
    return find_column(df, name) is not None


# Spark type names for the expected texts that other engines spell differently.
TYPE_ALIASES = {"varchar": "string", "integer": "int", "text": "string"}


def type_name(df: DataFrame, name: str) -> str | None:
    c = find_column(df, name)
    return None if c is None else df.schema[c].dataType.simpleString().lower()


def type_matches(actual: str | None, expected: str) -> bool:
    """Expected text is a case-insensitive substring of the type name."""
    if actual is None:
        return False
    exp = expected.lower()
    return exp in actual or TYPE_ALIASES.get(exp, exp) in actual


def row_count() -> Column:
    return F.count(F.lit(1))


def null_count(c: Column | str) -> Column:
    return F.count_if(_col(c).isNull())


def rows_minus_distinct(c: Column | str) -> Column:
    """Rows minus distinct non-null values: each NULL and each repeat counts."""
    return F.count(F.lit(1)) - F.count_distinct(_col(c))


def outside(c: Column | str, values: list[str]) -> Column:
    """The value if it is outside the accepted set, else NULL."""
    col = _col(c)
    return F.when(~col.isin(values), col)


def distinct_outside(c: Column | str, values: list[str]) -> Column:
    """Distinct non-null values outside the accepted set."""
    return F.count_distinct(outside(c, values))


def rows_outside(c: Column | str, values: list[str]) -> Column:
    """Rows whose non-null value is outside the accepted set."""
    col = _col(c)
    return F.count_if(col.isNotNull() & ~col.isin(values))


def blank_count(c: Column | str) -> Column:
    """Rows whose value is '' or all blanks; NULL passes."""
    return F.count_if(is_blank(c))


def violations(rule: Column) -> Column:
    """Rows where a rule is false; a NULL outcome passes."""
    return F.count_if(~rule)


def length_mismatch(c: Column | str, n: int) -> Column:
    col = _col(c)
    return F.count_if(col.isNotNull() & (F.length(col) != n))


def not_uppercase(c: Column | str) -> Column:
    col = _col(c)
    return F.count_if(col != F.upper(col))


def pattern_hits(c: Column | str, patterns: list[str]) -> Column:
    return F.count_if(like_any(c, patterns))


def share(predicate: Column) -> Column:
    """Share of rows meeting the predicate; NULL for an empty table."""
    return F.try_divide(F.count_if(predicate).cast("double"), F.count(F.lit(1)).cast("double"))


def share_exceeds(predicate: Column, limit: float) -> Column:
    """1 when the share exceeds the limit, else 0 (an empty table gives 0)."""
    return F.when(F.coalesce(share(predicate) > limit, F.lit(False)), 1).otherwise(0).cast("long")


def longer_than(c: Column | str, width: int) -> Column:
    col = _col(c)
    return F.count_if(F.length(col) > width)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values seen more than once, with their occurrences."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def missing_keys(source: DataFrame, target: DataFrame, source_key: str, target_key: str) -> DataFrame:
    """Keys of `source` (as text) that `target` lacks, with their `rows`; NULL is
    one of them. Rows are counted per key first, so repeats never reach the join."""
    per_key = source.groupBy(F.col(source_key).cast("string").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    present = target.select(F.col(target_key).cast("string").alias("key")).where(F.col("key").isNotNull()).distinct()
    return per_key.join(present, "key", "left_anti")


def rows_missing() -> Column:
    """All rows of `missing_keys`."""
    return F.coalesce(F.sum("rows"), F.lit(0))


def freshness(newest: str, as_of: datetime, warn_hours: float = 24, error_hours: float = 48) -> tuple[Column, Column]:
    """Age in hours of the newest load (a timestamp-without-zone column) at
    `as_of`, and its status (pass, warn, error); an age equal to a threshold
    falls on the lower side."""
    stamp = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    age = micros_between(newest, f"TIMESTAMP_NTZ'{stamp}'") / 3.6e9
    status = (F.when(F.col(newest).isNull(), F.lit("error"))
              .when(age > error_hours, F.lit("error"))
              .when(age > warn_hours, F.lit("warn"))
              .otherwise(F.lit("pass")))
    return age.cast("double"), status
