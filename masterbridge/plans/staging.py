"""Staging: clean and type the raw feed and the class tree.

Both are single projections over the raw scan (no filter, no dedupe), so the
optimizer prunes columns into the Parquet read and fuses everything into one
codegen stage. Staging is exposed as views, never stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterbridge.functions import (
    boolean_flag,
    clean_text,
    normalize_code,
    strict_cast,
    text_with_fallback,
    tristate_flag,
)
from masterbridge.operators.hierarchy import flatten_hierarchy

# Typed feed columns: (raw column, staged column, type).
TYPED_SECURITY_COLUMNS = [
    ("maturity_dt", "maturity_date", "date"),
    ("coupon_rate", "coupon_rate", "decimal(10,6)"),
    ("price_amt", "latest_price", "decimal(18,6)"),
    ("price_dt", "price_date", "date"),
    ("mkt_cap_amt", "market_cap", "decimal(20,2)"),
    ("create_ts", "created_at", "timestamp_ntz"),
    ("modify_ts", "updated_at", "timestamp_ntz"),
    ("_loaded_at", "loaded_at", "timestamp_ntz"),
]

STAGED_SECURITY_COLUMNS = [
    "security_id", "cusip", "isin", "sedol", "ticker", "security_name", "security_description",
    "issuer", "security_type_code", "asset_class_code", "sub_asset_class_code", "sector_code",
    "currency_iso", "country_iso", "maturity_date", "coupon_rate", "latest_price", "price_date",
    "market_cap", "is_active", "created_at", "updated_at", "loaded_at",
]


def stage_security_columns(cast=strict_cast) -> list:
    """The staged feed as expressions over the raw columns. `cast` decides
    how a value that does not convert is treated (strict: fail the job)."""
    typed = {staged: cast(F.col(raw), t, f"{raw} as {t}").alias(staged)
             for raw, staged, t in TYPED_SECURITY_COLUMNS}
    exprs = {
        "security_id": F.col("sec_id").alias("security_id"),
        "cusip": normalize_code("cusip_num").alias("cusip"),
        "isin": normalize_code("isin_code").alias("isin"),
        "sedol": normalize_code("sedol_code").alias("sedol"),
        "ticker": normalize_code("ticker_sym").alias("ticker"),
        "security_name": clean_text("sec_name").alias("security_name"),
        "security_description": text_with_fallback("sec_desc", "sec_name").alias("security_description"),
        "issuer": clean_text("issuer_name").alias("issuer"),
        "security_type_code": normalize_code("sec_type_code").alias("security_type_code"),
        "asset_class_code": normalize_code("asset_cls_code").alias("asset_class_code"),
        "sub_asset_class_code": normalize_code("sub_asset_cls_code").alias("sub_asset_class_code"),
        "sector_code": normalize_code("sector_code").alias("sector_code"),
        "currency_iso": normalize_code("currency_code").alias("currency_iso"),
        "country_iso": normalize_code("country_code").alias("country_iso"),
        "is_active": tristate_flag("status_flag", "A", "I").alias("is_active"),
    } | typed
    return [exprs[c] for c in STAGED_SECURITY_COLUMNS]


def stage_securities(raw: DataFrame) -> DataFrame:
    """One typed, cleaned row per raw row. A non-null value that does not
    convert, or overflows, fails the job."""
    return raw.select(*stage_security_columns())


def stage_delivered(raw: DataFrame) -> DataFrame:
    """Staging for checks of a feed that may lack columns: staged columns that
    need a missing one are left out instead of failing the whole."""
    def possible(column) -> bool:
        try:
            raw.select(column)
            return True
        except AnalysisException:
            return False

    return raw.select(*[c for c in stage_security_columns() if possible(c)])


def clean_asset_classes(raw: DataFrame) -> DataFrame:
    """The class tree's rows cleaned and typed, before flattening."""
    return raw.select(
        normalize_code("asset_cls_code").alias("asset_class_code"),
        clean_text("asset_cls_name").alias("asset_class_name"),
        clean_text("asset_cls_desc").alias("asset_class_description"),
        normalize_code("parent_cls_code").alias("parent_class_code"),
        strict_cast("hierarchy_level", "int", "hierarchy_level as int").alias("hierarchy_level"),
        boolean_flag("is_active", "Y").alias("is_active"),
        strict_cast("create_ts", "timestamp_ntz").alias("created_at"),
        strict_cast("modify_ts", "timestamp_ntz").alias("updated_at"),
        strict_cast("_loaded_at", "timestamp_ntz").alias("loaded_at"),
    )


STAGED_CLASS_COLUMNS = [
    "asset_class_code", "asset_class_name", "asset_class_description", "parent_class_code",
    "hierarchy_level", "is_active", "top_level_code", "top_level_name", "hierarchy_path",
    "resolved_depth", "created_at", "updated_at", "loaded_at",
]


def stage_asset_classes(raw: DataFrame, max_depth: int = 100) -> DataFrame:
    """Cleaned classes reachable from a root, each with its root, name path
    and computed depth; one row per path from a root."""
    flat = flatten_hierarchy(clean_asset_classes(raw), "asset_class_code", "parent_class_code",
                             "asset_class_name", max_depth=max_depth)
    return flat.select(*STAGED_CLASS_COLUMNS)
