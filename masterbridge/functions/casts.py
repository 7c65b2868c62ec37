"""Strict and lenient type conversions.

Staging must fail the job on a value that does not convert, whatever the
session's ANSI setting, so strict casts are written as try_cast plus an
explicit raise_error. The lenient form is what row-level validation uses to
find the offending rows without failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from masterbridge.functions.text import _col


# The whole text of a date or timestamp. Spark's own cast also takes parts of
# dates, text after a date, and offsets, which it drops.
FULL_TEXT = {
    "date": r"^\s*\d{4}-\d{1,2}-\d{1,2}\s*$",
    "timestamp_ntz": r"^\s*\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d{1,9})?)?)?\s*$",
}


def try_convert(c: Column | str, type_name: str) -> Column:
    """NULL where the value does not convert as a whole, or overflows."""
    converted = _col(c).try_cast(type_name)
    full = FULL_TEXT.get(type_name.lower())
    return F.when(_col(c).cast("string").rlike(full), converted) if full else converted


def conversion_fails(c: Column | str, type_name: str) -> Column:
    """True for a non-null value that does not convert to the type."""
    return _col(c).isNotNull() & try_convert(c, type_name).isNull()


def strict_cast(c: Column | str, type_name: str, label: str | None = None) -> Column:
    """Cast that raises on any non-null value that does not convert.

    Decimals round half-up and overflow raises; dates take YYYY-MM-DD;
    timestamps accept one-digit hours.
    """
    col = _col(c)
    what = label or type_name
    converted = try_convert(c, type_name)
    return F.when(
        col.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot convert to {what}: "), col.cast("string"))),
    ).otherwise(converted).cast(type_name)


def micros_between(start: str, end: str) -> Column:
    """Microseconds from `start` to `end`, two timestamp-without-zone column
    names or SQL literals; independent of the session time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def epoch_micros(ntz_column: str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without zone."""
    return micros_between("TIMESTAMP_NTZ'1970-01-01 00:00:00'", ntz_column)


def from_epoch_micros(column: str) -> Column:
    """Timestamp without zone that many microseconds after 1970-01-01 00:00."""
    return F.expr(f"timestampadd(MICROSECOND, {column}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
