"""The published target mart and the jobs that build and refresh it."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from masterbridge.functions import SECURITY_TYPE_DEFAULT, SECURITY_TYPE_GROUPS, encode_status, recode
from masterbridge.operators import joins
from masterbridge.operators.joins import lookup_join
from masterbridge.plans.mapping import (
    FALLBACK_LABEL,
    class_lookup,
    map_asset_class,
    map_strategy,
    with_fallback_class,
)
from masterbridge.plans.staging import stage_asset_classes, stage_securities
from masterbridge.sources import (
    load_class_crosswalk,
    load_strategy_crosswalk,
    publish_counted,
    publish_table,
    publish_view,
    read_source,
)
from masterbridge.sources.schemas import MART_CONTRACT

# Run time stamped on mapped and published rows when the caller passes none:
# a fixed instant, so a rebuild from the same inputs gives the same rows.
DEFAULT_RUN_TS = datetime(2027, 1, 1, tzinfo=timezone.utc)


def conform_schema(df: DataFrame, contract: list[tuple[str, str, int | None]]) -> DataFrame:
    """Cast, name and order columns to a target contract. Widths are kept as
    column metadata; values are neither padded nor truncated."""
    cols = []
    for name, type_name, width in contract:
        meta = {"max_length": width} if width else {}
        cols.append(F.col(name).cast(type_name).alias(name, metadata=meta))
    return df.select(*cols)


def build_mart(securities: DataFrame, class_map: DataFrame, strategy_map: DataFrame,
               run_ts: datetime, fill_unmapped: bool = False, fallback_label: str = FALLBACK_LABEL,
               class_map_rows: int | None = None, strategy_map_rows: int | None = None) -> DataFrame:
    """One mart row per staged row: the class from level 1 (by class code),
    the strategy from level 2 (by security id), recoded type and status, and
    audit columns naming the rule that fired. A class code without a level-1
    row leaves the class NULL, or with `fill_unmapped` takes the fallback
    class."""
    # Staged columns the mart does not emit still have to convert: an observed
    # metric over them keeps their casts in this job, so a bad value fails
    # the build without another scan.
    unused = [c for c in ("sector_code", "created_at", "updated_at", "loaded_at") if c in securities.columns]
    if unused:
        securities = securities.observe(Observation("staged_casts"), *[F.count(c).alias(c) for c in unused])
    return mart_rows(with_maps(securities, class_map, strategy_map, fill_unmapped, fallback_label, class_map_rows, strategy_map_rows), run_ts)


def with_maps(securities: DataFrame, class_map: DataFrame, strategy_map: DataFrame, fill_unmapped: bool = False,
              fallback_label: str = FALLBACK_LABEL, class_map_rows: int | None = None, strategy_map_rows: int | None = None) -> DataFrame:
    """Staged rows with their class (`_m_...`) and strategy (`_s_...`) looked up in both maps."""
    class_rows = class_map.count() if class_map_rows is None else class_map_rows

    def classed(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, class_lookup(class_map), "asset_class_code", lookup_rows=class_rows)
        return with_fallback_class(joined, fallback_label) if fill_unmapped else joined

    return with_strategy(classed(securities), strategy_map, classed, strategy_map_rows)


def with_strategy(rows: DataFrame, strategy_map: DataFrame, classed: Callable[[DataFrame], DataFrame], map_rows: int | None = None) -> DataFrame:
    """`rows` with the strategy (`_s_...`) that the map has for their id. They have been
    given their target class (`_m_...`) by `classed`, which looks it up by source class code.

    The map has one row per id and is as long as the feed. Most ids have the strategy
    that is usual for their target class and strategy code, so beyond the broadcast bound
    only ids and these two are shuffled, to find the ids with another one. These and the
    usual strategies are broadcast; if they are too many as well, whole rows are shuffled.
    Source class codes grow in number with the feed, target classes don't."""
    codes, strategy = ["_m_hit", "_m_code", "sub_asset_class_code"], ["_s_code", "_s_desc", "_s_method"]
    mapped = strategy_map.select(
        "security_id",
        F.col("source_asset_class_code").alias("asset_class_code"),
        F.col("source_strategy_code").alias("sub_asset_class_code"),
        F.col("target_strategy_code").alias("_s_code"),
        F.col("target_strategy_desc").alias("_s_desc"),
        F.col("strategy_mapping_method").alias("_s_method"),
    )
    l2 = mapped.where(F.col("security_id").isNotNull()).select("security_id", *strategy)
    map_rows = l2.count() if map_rows is None else map_rows
    if map_rows <= joins.MAX_BROADCAST_ROWS:
        return lookup_join(rows, l2, "security_id", lookup_rows=map_rows)
    seen = classed(mapped.drop("security_id")).select(*[F.col(c).alias(f"_of_{c}") for c in codes], *strategy).distinct()
    usual = seen.groupBy(*[f"_of_{c}" for c in codes]).agg(F.min(F.struct(*strategy)).alias("_usual")).checkpoint()
    if usual.count() > joins.MAX_BROADCAST_ROWS:
        return lookup_join(rows, l2, "security_id", lookup_rows=map_rows)

    def with_usual(df: DataFrame) -> DataFrame:
        same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in codes]
        return df.join(F.broadcast(usual), same, "left").drop(*[f"_of_{c}" for c in codes])

    own = rows.select("security_id", *codes).where("security_id is not null").join(l2, "security_id", "left")
    found = F.when(F.col("_s_method").isNotNull(), F.struct(*strategy)).alias("_other")
    others = with_usual(own).select("security_id", "_usual", found).where(~F.col("_usual").eqNullSafe(F.col("_other")))
    others = others.select("security_id", "_other", F.lit(True).alias("_differs")).distinct().checkpoint()
    others_rows = others.count()
    if others_rows > joins.MAX_BROADCAST_ROWS:
        return lookup_join(rows, l2, "security_id", lookup_rows=map_rows)
    joined = lookup_join(with_usual(rows), others, "security_id", lookup_rows=others_rows)
    chosen = F.when(F.col("_differs"), F.col("_other")).when(F.col("security_id").isNotNull(), F.col("_usual"))
    return joined.withColumn("_usual", chosen).select(*rows.columns, *[F.col(f"_usual.{c}").alias(c) for c in strategy])


def mart_rows(mapped: DataFrame, run_ts: datetime) -> DataFrame:
    """Staged rows with their class (`_m_...`) and strategy (`_s_...`) as the contract wants them."""
    out = mapped.select(
        F.col("security_id").alias("SECURITY_ID"),
        F.col("cusip").alias("CUSIP"),
        F.col("isin").alias("ISIN"),
        F.col("sedol").alias("SEDOL"),
        F.col("ticker").alias("TICKER_SYMBOL"),
        F.col("security_name").alias("SECURITY_NAME"),
        F.col("security_description").alias("SECURITY_DESCRIPTION"),
        F.col("issuer").alias("ISSUER_NAME"),
        F.col("_m_code").alias("ASSET_CLASS_CODE"),
        F.col("_m_class").alias("ASSET_CLASS"),
        F.col("_s_code").alias("STRATEGY_CODE"),
        F.col("_s_desc").alias("STRATEGY_DESCRIPTION"),
        recode("security_type_code", SECURITY_TYPE_GROUPS, SECURITY_TYPE_DEFAULT).alias("SECURITY_TYPE"),
        F.col("currency_iso").alias("BASE_CURRENCY"),
        F.col("country_iso").alias("COUNTRY_CODE"),
        F.col("maturity_date").alias("MATURITY_DATE"),
        F.col("coupon_rate").alias("COUPON_RATE"),
        F.col("latest_price").alias("PRICE"),
        F.col("price_date").alias("PRICE_DATE"),
        F.col("market_cap").alias("MARKET_CAP"),
        encode_status("is_active").alias("STATUS"),
        F.col("_m_method").alias("_L1_MAPPING_METHOD"),
        F.col("_s_method").alias("_L2_MAPPING_METHOD"),
        F.col("asset_class_code").alias("_SOURCE_ASSET_CLASS_CODE"),
        F.lit(run_ts).cast("timestamp").alias("_TRANSFORMATION_TS"),
    )
    return conform_schema(out, MART_CONTRACT)


def remap(staged_securities: DataFrame, staged_classes: DataFrame, class_crosswalk: DataFrame,
          strategy_crosswalk: DataFrame, target: str, run_ts: datetime,
          fallback_label: str = FALLBACK_LABEL, fill_unmapped: bool = False) -> dict[str, DataFrame]:
    """Rebuild class map, strategy map and mart from staged inputs, replacing
    the three tables under `target`. Each table is read back before the next
    step uses it, so no step recomputes an earlier one."""
    class_map, class_rows = publish_counted(
        map_asset_class(staged_classes, class_crosswalk, run_ts, fallback_label), f"{target}/class_map")
    strategy_map, strategy_rows = publish_counted(
        map_strategy(staged_securities, class_map, strategy_crosswalk, run_ts, fill_unmapped, class_rows),
        f"{target}/strategy_map")
    mart = publish_table(build_mart(staged_securities, class_map, strategy_map, run_ts, fill_unmapped, fallback_label,
                                    class_rows, strategy_rows), f"{target}/mart")
    return {"class_map": class_map, "strategy_map": strategy_map, "mart": mart}


def build_all(spark: SparkSession, source_dir: str, target: str, run_ts: datetime = DEFAULT_RUN_TS,
              fallback_label: str = FALLBACK_LABEL, fill_unmapped: bool = False, read=None) -> dict[str, DataFrame]:
    """Full build: load both crosswalks with declared types, expose staging as
    views, then write class map, strategy map and mart, each replacing the
    previous table. A staging cast that fails aborts the build. `read`
    (default: Parquet tables) reads a raw table by name, e.g.
    `sources.read_extract_source` for CSV feed extracts."""
    read = read or read_source
    class_cw = load_class_crosswalk(spark, source_dir, read)
    strategy_cw = load_strategy_crosswalk(spark, source_dir, read)
    staged_sec = publish_view(stage_securities(read(spark, "securities", source_dir)), "stg_securities")
    staged_cls = publish_view(stage_asset_classes(read(spark, "asset_classes", source_dir)), "stg_asset_classes")
    tables = remap(staged_sec, staged_cls, class_cw, strategy_cw, target, run_ts, fallback_label, fill_unmapped)
    return {"staged_securities": staged_sec, "staged_classes": staged_cls,
            "class_crosswalk": class_cw, "strategy_crosswalk": strategy_cw} | tables
