"""Tiered code translation through the two editable crosswalks.

Level 1 maps asset classes (DIRECT, else PARENT_ROLLUP on the root, else
FALLBACK). Level 2 maps each security to a strategy (DIRECT, else the class's
ASSET_CLASS_DEFAULT, else FALLBACK). Every output row records the rule that
fired. Crosswalk keys match by exact equality; NULL never matches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterbridge.operators.joins import lookup_join
from masterbridge.operators.ranking import asc, best_per_key, sort_key
from masterbridge.operators.tiers import Tier, resolve_tiers

FALLBACK_LABEL = "Other / Unclassified"
FALLBACK_CLASS_CODE = "OTHR"
FALLBACK_PRIORITY = 99
FALLBACK_STRATEGY_CODE = "OTHR_DEF"
FALLBACK_STRATEGY_DESC = "Other - Unclassified"


def winning_class_rows(crosswalk: DataFrame) -> DataFrame:
    """One row per non-null source code: lowest priority, then lowest target
    code, then lowest target class (NULLs last), with the key's row count."""
    order = sort_key(asc("mapping_priority"), asc("target_asset_class_code"), asc("target_asset_class"))
    keyed = crosswalk.where(F.col("source_asset_class_code").isNotNull())
    return best_per_key(keyed, ["source_asset_class_code"], order, count_as="duplicates")


def default_strategy_per_class(crosswalk: DataFrame) -> DataFrame:
    """Per non-null target class, its default strategy: lowest priority, then
    lowest strategy code (NULLs last)."""
    order = sort_key(asc("mapping_priority"), asc("target_strategy_code"), asc("target_strategy_desc"))
    keyed = crosswalk.where(F.col("target_asset_class_code").isNotNull()).select(
        "target_asset_class_code", "target_strategy_code", "target_strategy_desc", "mapping_priority")
    return best_per_key(keyed, ["target_asset_class_code"], order)


def map_asset_class(classes: DataFrame, crosswalk: DataFrame, run_ts: datetime,
                    fallback_label: str = FALLBACK_LABEL) -> DataFrame:
    """Level-1 map: one row per distinct staged class code.

    DIRECT when the code is a crosswalk key (even if that key's targets are
    NULL); else PARENT_ROLLUP when the root's code is a key (intermediate
    ancestors are not tried); else FALLBACK to the label, 'OTHR', 99.
    """
    per_code = best_per_key(
        classes.select(
            "asset_class_code", "asset_class_name", "top_level_code", "top_level_name", "hierarchy_path"),
        ["asset_class_code"],
        sort_key(asc("asset_class_name"), asc("top_level_code"), asc("top_level_name"), asc("hierarchy_path")),
    )
    fields = {"target_asset_class": "target_asset_class", "target_asset_class_code": "target_asset_class_code",
              "mapping_priority": "mapping_priority"}
    best = winning_class_rows(crosswalk)
    bound = crosswalk.count()  # the winning rows are at most the crosswalk's rows
    tiers = [
        Tier("DIRECT", best, "asset_class_code", "source_asset_class_code", fields, bound),
        Tier("PARENT_ROLLUP", best, "top_level_code", "source_asset_class_code", fields, bound),
    ]
    fallback = {"target_asset_class": F.lit(fallback_label), "target_asset_class_code": F.lit(FALLBACK_CLASS_CODE),
                "mapping_priority": F.lit(FALLBACK_PRIORITY)}
    resolved = resolve_tiers(per_code, tiers, fallback, "FALLBACK", "mapping_method")
    return resolved.select(
        F.col("asset_class_code").alias("source_asset_class_code"),
        F.col("asset_class_name").alias("source_asset_class_name"),
        F.col("top_level_code").alias("source_top_level_code"),
        F.col("top_level_name").alias("source_top_level_name"),
        F.col("hierarchy_path").alias("source_hierarchy_path"),
        "target_asset_class",
        "target_asset_class_code",
        "mapping_method",
        F.col("mapping_priority").cast("int").alias("mapping_priority"),
        F.lit(run_ts).cast("timestamp").alias("mapped_at"),
    )


def class_lookup(class_map: DataFrame) -> DataFrame:
    """Level-1 rows keyed by source class code, for joining securities."""
    return class_map.select(
        F.col("source_asset_class_code").alias("asset_class_code"),
        F.lit(True).alias("_m_hit"),
        F.col("target_asset_class_code").alias("_m_code"),
        F.col("target_asset_class").alias("_m_class"),
        F.col("mapping_method").alias("_m_method"),
    )


def with_fallback_class(df: DataFrame, fallback_label: str = FALLBACK_LABEL) -> DataFrame:
    """Give rows whose class code has no level-1 row the fallback class."""
    missing = F.col("_m_hit").isNull()
    return df.withColumns({
        "_m_code": F.when(missing, F.lit(FALLBACK_CLASS_CODE)).otherwise(F.col("_m_code")),
        "_m_class": F.when(missing, F.lit(fallback_label)).otherwise(F.col("_m_class")),
        "_m_method": F.when(missing, F.lit("FALLBACK")).otherwise(F.col("_m_method")),
        "_m_hit": F.lit(True),
    })


def strategy_candidates(securities: DataFrame, class_map: DataFrame, crosswalk: DataFrame,
                        fill_unmapped: bool = False, class_map_rows: int | None = None) -> DataFrame:
    """Every level-2 candidate of every staged row (before picking one per id).

    A row whose strategy is a crosswalk key gets one DIRECT candidate per
    matching crosswalk row, but only if its class has a level-1 row. A row
    whose strategy matches no key gets its class's default strategy, else the
    fallback strategy. With `fill_unmapped`, a class without a level-1 row
    counts as the fallback class, so every row gets a candidate.
    """
    sec = securities.select("security_id", "asset_class_code", "sub_asset_class_code")
    strategies = crosswalk.select(
        F.col("source_strategy_code").alias("sub_asset_class_code"),
        F.lit(True).alias("_x_hit"),
        F.col("target_strategy_code").alias("_x_code"),
        F.col("target_strategy_desc").alias("_x_desc"),
        F.col("mapping_priority").alias("_x_prio"),
    ).where(F.col("sub_asset_class_code").isNotNull())
    bound = crosswalk.count()  # strategies and class defaults are at most the crosswalk's rows
    joined = lookup_join(sec, class_lookup(class_map), "asset_class_code", lookup_rows=class_map_rows)
    if fill_unmapped:
        joined = with_fallback_class(joined)
    joined = lookup_join(joined, strategies, "sub_asset_class_code", lookup_rows=bound)
    default = Tier("ASSET_CLASS_DEFAULT", default_strategy_per_class(crosswalk), "_m_code", "target_asset_class_code",
                   {"_d_code": "target_strategy_code", "_d_desc": "target_strategy_desc",
                    "_d_class": "target_asset_class_code"}, bound)
    fallback = {"_d_code": F.lit(FALLBACK_STRATEGY_CODE), "_d_desc": F.lit(FALLBACK_STRATEGY_DESC),
                "_d_class": F.coalesce(F.col("_m_code"), F.lit(FALLBACK_CLASS_CODE))}
    joined = resolve_tiers(joined, [default], fallback, "FALLBACK", "_d_method")
    has_class = F.col("_m_hit").isNotNull()
    has_strategy = F.col("_x_hit").isNotNull()
    kept = joined.where(~has_strategy | has_class)

    def pick(direct, other):
        return F.when(has_strategy, F.col(direct) if isinstance(direct, str) else direct).otherwise(F.col(other))

    return kept.select(
        "security_id",
        F.col("asset_class_code").alias("source_asset_class_code"),
        F.col("sub_asset_class_code").alias("source_strategy_code"),
        pick("_m_code", "_d_class").alias("target_asset_class_code"),
        pick("_x_code", "_d_code").alias("target_strategy_code"),
        pick("_x_desc", "_d_desc").alias("target_strategy_desc"),
        pick(F.lit("DIRECT"), "_d_method").alias("strategy_mapping_method"),
        F.when(has_strategy, F.col("_x_prio")).otherwise(F.lit(FALLBACK_PRIORITY)).cast("int").alias("mapping_priority"),
    )


def map_strategy(securities: DataFrame, class_map: DataFrame, crosswalk: DataFrame,
                 run_ts: datetime, fill_unmapped: bool = False, class_map_rows: int | None = None) -> DataFrame:
    """Level-2 map: one row per distinct security_id (NULL is one id), the
    candidate with the lowest priority (NULL last), then strategy code, then
    description. A known strategy with an unknown class gives no row unless
    `fill_unmapped` is set."""
    cands = strategy_candidates(securities, class_map, crosswalk, fill_unmapped, class_map_rows)
    fields = ["mapping_priority", "target_strategy_code", "target_strategy_desc", "target_asset_class_code",
              "source_asset_class_code", "source_strategy_code", "strategy_mapping_method"]
    # The order is made of the row's own fields, so the shuffle carries each of them once.
    first = F.min(sort_key(*map(asc, fields))).alias("_first")
    best = cands.groupBy("security_id").agg(first).select(
        "security_id", *[F.col(f"_first.k{2 * i + 1}").alias(c) for i, c in enumerate(fields)])
    return best.select(
        "security_id", "source_asset_class_code", "source_strategy_code", "target_asset_class_code",
        "target_strategy_code", "target_strategy_desc", "strategy_mapping_method", "mapping_priority",
        F.lit(run_ts).cast("timestamp").alias("mapped_at"),
    )
