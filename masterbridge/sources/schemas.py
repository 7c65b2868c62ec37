"""Declared schemas of the raw tables, the crosswalk seeds and the outputs.

Raw tables arrive as text, so every raw column is a nullable string; typing
happens in staging. Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T


def all_strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


SECURITIES_COLUMNS = [
    "sec_id", "sec_name", "sec_desc", "cusip_num", "isin_code", "sedol_code", "ticker_sym",
    "sec_type_code", "asset_cls_code", "sub_asset_cls_code", "currency_code", "country_code",
    "issuer_name", "maturity_dt", "coupon_rate", "price_amt", "price_dt", "mkt_cap_amt",
    "sector_code", "status_flag", "create_ts", "modify_ts", "_loaded_at",
]
ASSET_CLASSES_COLUMNS = [
    "asset_cls_code", "asset_cls_name", "asset_cls_desc", "parent_cls_code", "hierarchy_level",
    "is_active", "create_ts", "modify_ts", "_loaded_at",
]
CLASSIFICATIONS_COLUMNS = [
    "sec_id", "classification_scheme", "classification_code", "classification_name",
    "effective_dt", "end_dt", "_loaded_at",
]
CLASS_CROSSWALK_COLUMNS = [
    "source_asset_class_code", "source_asset_class_desc", "target_asset_class",
    "target_asset_class_code", "mapping_priority",
]
STRATEGY_CROSSWALK_COLUMNS = [
    "source_strategy_code", "source_strategy_desc", "target_asset_class_code",
    "target_strategy_code", "target_strategy_desc", "mapping_priority",
]

RAW_SCHEMAS: dict[str, T.StructType] = {
    "securities": all_strings(SECURITIES_COLUMNS),
    "asset_classes": all_strings(ASSET_CLASSES_COLUMNS),
    "security_classifications": all_strings(CLASSIFICATIONS_COLUMNS),
    "class_crosswalk": all_strings(CLASS_CROSSWALK_COLUMNS),
    "strategy_crosswalk": all_strings(STRATEGY_CROSSWALK_COLUMNS),
}

# Rows that were sent again, and crosswalks after an edit, look like the first ones.
RAW_SCHEMAS |= {"securities_resent": RAW_SCHEMAS["securities"], "class_crosswalk_edited": RAW_SCHEMAS["class_crosswalk"],
                "strategy_crosswalk_edited": RAW_SCHEMAS["strategy_crosswalk"]}

# Typed crosswalks as the seeds declare them: text kept exactly, priority int.
CLASS_CROSSWALK_TYPES = {c: "string" for c in CLASS_CROSSWALK_COLUMNS} | {"mapping_priority": "int"}
STRATEGY_CROSSWALK_TYPES = {c: "string" for c in STRATEGY_CROSSWALK_COLUMNS} | {"mapping_priority": "int"}

TEST_RESULTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_started_at", T.TimestampType()),
    T.StructField("runner", T.StringType()),
    T.StructField("suite", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("check_category", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("execution_time", T.DoubleType()),
    T.StructField("message", T.StringType()),
])
RAW_SCHEMAS["test_results"] = TEST_RESULTS_SCHEMA

# The target system's securities contract, in order, with declared text widths
# (None: not a text column or no width).
MART_CONTRACT: list[tuple[str, str, int | None]] = [
    ("SECURITY_ID", "string", 50),
    ("CUSIP", "string", 9),
    ("ISIN", "string", 12),
    ("SEDOL", "string", 7),
    ("TICKER_SYMBOL", "string", 20),
    ("SECURITY_NAME", "string", 100),
    ("SECURITY_DESCRIPTION", "string", 255),
    ("ISSUER_NAME", "string", 100),
    ("ASSET_CLASS_CODE", "string", 10),
    ("ASSET_CLASS", "string", 100),
    ("STRATEGY_CODE", "string", 20),
    ("STRATEGY_DESCRIPTION", "string", 255),
    ("SECURITY_TYPE", "string", 20),
    ("BASE_CURRENCY", "string", 3),
    ("COUNTRY_CODE", "string", 2),
    ("MATURITY_DATE", "date", None),
    ("COUPON_RATE", "decimal(10,6)", None),
    ("PRICE", "decimal(18,6)", None),
    ("PRICE_DATE", "date", None),
    ("MARKET_CAP", "decimal(20,2)", None),
    ("STATUS", "string", 1),
    ("_L1_MAPPING_METHOD", "string", 20),
    ("_L2_MAPPING_METHOD", "string", 20),
    ("_SOURCE_ASSET_CLASS_CODE", "string", 50),
    ("_TRANSFORMATION_TS", "timestamp", None),
]

# Target class codes the mart accepts.
ACCEPTED_CLASS_CODES = [
    "EQD", "EQI", "EQEM", "EQSM", "EQLG", "FIG", "FIC", "FIM", "FIHY", "FIIG", "FIMB", "FIAB",
    "FITIP", "FIIN", "FIEM", "AHFN", "APRE", "ARET", "ACOM", "AINF", "CASH", "CONV", "PREF",
    "MLTB", "OTHR",
]
ACCEPTED_SECURITY_TYPES = [
    "EQUITY", "FIXED_INCOME", "OPTION", "FUTURE", "CASH_EQUIV", "CONVERTIBLE", "PREFERRED",
    "ALTERNATIVE", "OTHER",
]
ACCEPTED_STATUSES = ["A", "I", "U"]
L1_METHODS = ["DIRECT", "PARENT_ROLLUP", "FALLBACK"]
L2_METHODS = ["DIRECT", "ASSET_CLASS_DEFAULT", "FALLBACK"]
