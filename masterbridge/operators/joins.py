"""Lookup joins that stay fast when the lookup grows or a key is hot.

A lookup side is broadcast only after its row count has been checked against
a bound. Beyond the bound both sides are shuffled once. Adaptive execution then
splits the partitions of keys that carry a large share of the rows, and rows
without a key, which match nothing, are spread over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup up to this many rows is broadcast.
MAX_BROADCAST_ROWS = 500_000
# Parts that rows without a key are dealt to, instead of meeting in one task.
KEYLESS_PARTS = 10_000


def _keys(on: str | list[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup_join(probe: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left",
                max_broadcast_rows: int | None = None, lookup_rows: int | None = None) -> DataFrame:
    """Equi-join a large probe side to a lookup that is near-unique per key.

    NULL keys never match. `how` is 'left' or 'inner'. Small lookups are
    broadcast (counted first, unless the caller has: `lookup_rows`); with larger
    ones both sides are read and shuffled once.
    """
    keys = _keys(on)
    limit = MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    if (lookup.count() if lookup_rows is None else lookup_rows) <= limit:
        return probe.join(F.broadcast(lookup), keys, how)
    if how == "inner":
        return probe.join(lookup, keys, how)
    keyless = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    part = F.when(keyless, 1 + F.pmod(F.xxhash64(*probe.columns), F.lit(KEYLESS_PARTS))).otherwise(0)
    return (probe.withColumn("_part", part)
            .join(lookup.withColumn("_part", F.lit(0).cast("long")), [*keys, "_part"], how).drop("_part"))


def anti_join(probe: DataFrame, keys_df: DataFrame, on: str | list[str],
              max_broadcast_rows: int | None = None) -> DataFrame:
    """Probe rows whose key is not among `keys_df`'s keys (NULL keys are kept,
    as they match nothing). The key side is broadcast only after a size check."""
    keys = _keys(on)
    distinct_keys = keys_df.select(*keys).distinct()
    limit = MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    if distinct_keys.count() <= limit:
        return probe.join(F.broadcast(distinct_keys), keys, "left_anti")
    return probe.join(distinct_keys, keys, "left_anti")
