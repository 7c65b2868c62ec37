"""Tiered code translation: the first tier whose key matches wins.

Each tier is a lookup with one row per key (its best row already chosen)
matched on a column of the input. A row takes every field from the first
tier whose key it matched, even when that tier's fields are NULL, so tiers
never mix; rows that match no tier take the fallback values. The name of the
tier that fired is recorded. All tiers are resolved in one pass of left
joins, with no union of per-tier results.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterbridge.operators.joins import lookup_join


@dataclass
class Tier:
    """One translation tier: `lookup[key]` matched against input column `probe`;
    `fields` maps output names to lookup columns."""

    name: str
    lookup: DataFrame
    probe: str
    key: str
    fields: dict[str, str] = field(default_factory=dict)
    # A proven upper bound on the lookup's rows, when the caller has one.
    rows: int | None = None


def resolve_tiers(df: DataFrame, tiers: list[Tier], fallback: dict[str, Column], fallback_name: str,
                  method_col: str) -> DataFrame:
    """Add the output fields and `method_col` to every input row."""
    joined = df
    helper: set[str] = set()
    for i, tier in enumerate(tiers):
        cols = [F.col(tier.key).alias(tier.probe), F.lit(True).alias(f"_tier{i}_hit")]
        cols += [F.col(src).alias(f"_tier{i}_{out}") for out, src in tier.fields.items()]
        helper |= {f"_tier{i}_hit"} | {f"_tier{i}_{out}" for out in tier.fields}
        lookup = tier.lookup.where(F.col(tier.key).isNotNull()).select(*cols)
        joined = lookup_join(joined, lookup, tier.probe, lookup_rows=tier.rows)
    outputs = {}
    for out, default in fallback.items():
        expr = None
        for i, tier in enumerate(tiers):
            if out not in tier.fields:
                continue
            hit = F.col(f"_tier{i}_hit").isNotNull()
            expr = F.when(hit, F.col(f"_tier{i}_{out}")) if expr is None else expr.when(hit, F.col(f"_tier{i}_{out}"))
        outputs[out] = default if expr is None else expr.otherwise(default)
    method = None
    for i, tier in enumerate(tiers):
        hit = F.col(f"_tier{i}_hit").isNotNull()
        method = F.when(hit, F.lit(tier.name)) if method is None else method.when(hit, F.lit(tier.name))
    method = F.lit(fallback_name) if method is None else method.otherwise(F.lit(fallback_name))
    return joined.select(*[c for c in joined.columns if c not in helper],
                         *[v.alias(k) for k, v in outputs.items()], method.alias(method_col))


def fill_defaults(df: DataFrame, defaults: dict[str, Column | object]) -> DataFrame:
    """Replace NULLs column by column with a constant or expression."""
    cols = []
    for c in df.columns:
        if c in defaults:
            d = defaults[c]
            cols.append(F.coalesce(F.col(c), d if isinstance(d, Column) else F.lit(d)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
