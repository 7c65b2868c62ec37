"""Code translation expressions: flags, recoding tables and status letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from masterbridge.functions.text import _col, normalize_code

# Target security types and the source type codes that map to each one
# (exact match after staging); anything else, NULL included, is OTHER.
SECURITY_TYPE_GROUPS: dict[str, list[str]] = {
    "EQUITY": ["EQ", "EQUITY", "STK"],
    "FIXED_INCOME": ["FI", "BOND", "FIXED"],
    "OPTION": ["OPT", "OPTION"],
    "FUTURE": ["FUT", "FUTURE"],
    "CASH_EQUIV": ["CASH", "MM"],
    "CONVERTIBLE": ["CONV", "CONVERT"],
    "PREFERRED": ["PREF", "PFD"],
    "ALTERNATIVE": ["ALT", "ALTERNATIVE"],
}
SECURITY_TYPE_DEFAULT = "OTHER"


def recode(c: Column | str, groups: dict[str, list[str]], default: str) -> Column:
    """Map each listed source value to its group name; everything else to default."""
    col = _col(c)
    expr = None
    for target, sources in groups.items():
        cond = col.isin(sources)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def recognised_codes(groups: dict[str, list[str]]) -> list[str]:
    return [s for sources in groups.values() for s in sources]


def tristate_flag(c: Column | str, yes: str, no: str) -> Column:
    """True when the normalised value is `yes`, false when `no`, else NULL."""
    code = normalize_code(c)
    return F.when(code == yes, F.lit(True)).when(code == no, F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def boolean_flag(c: Column | str, yes: str) -> Column:
    """True only when the normalised value is `yes`; NULL and anything else false."""
    return F.coalesce(normalize_code(c) == yes, F.lit(False))


def encode_status(c: Column | str) -> Column:
    """True, false, NULL become 'A', 'I', 'U'."""
    col = _col(c)
    return F.when(col, F.lit("A")).when(~col, F.lit("I")).otherwise(F.lit("U"))
