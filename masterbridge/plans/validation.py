"""Validation of every layer: the seven check suites and the declared tests.

Suites report one row per check (suite, check_name, category, status,
observed). Declared tests report failures per test with the convention of
schema tests: `unique` counts repeated non-null values, `not_null` NULL rows,
`accepted_values` distinct values outside the set. Everything can be
returned in the shape of the results history (one row per check per run).
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.operators import checks as q
from masterbridge.operators.suite import Check, Lazily, between, count_difference, made, positive, run_checks, run_suites, without_repeats
from masterbridge.plans.layers import Layers
from masterbridge.sources.schemas import (
    ACCEPTED_CLASS_CODES,
    ACCEPTED_SECURITY_TYPES,
    ACCEPTED_STATUSES,
    L1_METHODS,
    L2_METHODS,
)

VOLUME_BOUNDS = (1, 100_000)
FALLBACK_LIMIT = 0.2
# Substrings that betray source-system naming in published values.
CLASS_LEAK_PATTERNS = ["EQ_DOM", "FI_GOV", "ALT_HF", "sec_", "cls_"]
TYPE_LEAK_PATTERNS = ["EQ", "FI", "ALT", "BOND", "STK"]


def _present(df: DataFrame, col: str) -> Check:
    return Check(f"{col} present", "Schema", schema_value=lambda: int(q.column_exists(made(df), col)),
                 passes=positive)


def _agg(name: str, category: str, df: DataFrame, expr, **kw) -> Check:
    return Check(name, category, frame=df, expr=lambda _df: expr(), **kw)


def _accepted(name: str, category: str, df: DataFrame, col: str, values: list[str]) -> Check:
    """Distinct non-null values outside the accepted set."""
    return Check(name, category, frame=df, values=lambda: q.outside(col, values))


def raw_securities_checks(raw: DataFrame, bounds: tuple[int, int] = VOLUME_BOUNDS) -> list[Check]:
    cols = ["sec_id", "sec_name", "asset_cls_code", "cusip_num", "isin_code", "sub_asset_cls_code", "status_flag"]
    return [_present(raw, c) for c in cols] + [
        _agg("sec_id has no nulls", "Completeness", raw, lambda: q.null_count("sec_id")),
        without_repeats("sec_id has no repeats", "Uniqueness", raw, "sec_id"),
        _agg("volume within bounds", "Volume", raw, q.row_count, passes=between(*bounds)),
        _accepted("status_flag within A or I", "Validity", raw, "status_flag", ["A", "I"]),
    ]


def raw_asset_class_checks(raw: DataFrame) -> list[Check]:
    cols = ["asset_cls_code", "asset_cls_name", "parent_cls_code", "hierarchy_level"]
    return [_present(raw, c) for c in cols] + [
        _agg("asset_cls_code has no nulls", "Completeness", raw, lambda: q.null_count("asset_cls_code")),
        without_repeats("asset_cls_code has no repeats", "Uniqueness", raw, "asset_cls_code"),
        _accepted("is_active within Y or N", "Validity", raw, "is_active", ["Y", "N"]),
    ]


def staging_checks(staged: DataFrame, raw: DataFrame) -> list[Check]:
    return [
        _agg("security_id has no nulls", "Completeness", staged, lambda: q.null_count("security_id")),
        without_repeats("security_id has no repeats", "Uniqueness", staged, "security_id"),
        _agg("asset_class_code has no nulls", "Completeness", staged, lambda: q.null_count("asset_class_code")),
        _agg("currency is three letters", "Format", staged, lambda: q.length_mismatch("currency_iso", 3)),
        _agg("country is two letters", "Format", staged, lambda: q.length_mismatch("country_iso", 2)),
        _agg("codes are upper case", "Standardization", staged, lambda: q.not_uppercase("asset_class_code")),
        count_difference("staged rows equal raw rows", "Reconciliation", staged, raw),
    ]


def class_map_checks(class_map: DataFrame, limit: float = FALLBACK_LIMIT) -> list[Check]:
    m = class_map
    return [
        _agg("source code has no nulls", "Completeness", m, lambda: q.null_count("source_asset_class_code")),
        without_repeats("source code has no repeats", "Uniqueness", m, "source_asset_class_code"),
        _agg("target class has no nulls", "Completeness", m, lambda: q.null_count("target_asset_class")),
        _agg("target code has no nulls", "Completeness", m, lambda: q.null_count("target_asset_class_code")),
        _accepted("method within known set", "Validity", m, "mapping_method", L1_METHODS),
        _agg("fallback share at most a fifth", "Business Rule", m,
             lambda: q.share_exceeds(F.col("mapping_method") == "FALLBACK", limit)),
    ]


def strategy_map_checks(strategy_map: DataFrame) -> list[Check]:
    m = strategy_map
    return [
        _agg("security_id has no nulls", "Completeness", m, lambda: q.null_count("security_id")),
        without_repeats("security_id has no repeats", "Uniqueness", m, "security_id"),
        _agg("target strategy has no nulls", "Completeness", m, lambda: q.null_count("target_strategy_code")),
        _agg("target description has no nulls", "Completeness", m, lambda: q.null_count("target_strategy_desc")),
        _accepted("method within known set", "Validity", m, "strategy_mapping_method", L2_METHODS),
    ]


def mart_checks(mart: DataFrame, accepted_classes: list[str] = ACCEPTED_CLASS_CODES) -> list[Check]:
    present = ["SECURITY_ID", "CUSIP", "ISIN", "ASSET_CLASS_CODE", "ASSET_CLASS", "STRATEGY_CODE",
               "STRATEGY_DESCRIPTION", "SECURITY_TYPE", "STATUS"]
    required = ["SECURITY_ID", "SECURITY_NAME", "ASSET_CLASS_CODE", "SECURITY_TYPE"]
    out = [_present(mart, c) for c in present]
    out += [_agg(f"{c} has no nulls", "Completeness", mart, (lambda c=c: q.null_count(c))) for c in required]
    out += [
        without_repeats("SECURITY_ID has no repeats", "Uniqueness", mart, "SECURITY_ID"),
        _accepted("ASSET_CLASS_CODE accepted", "Validity", mart, "ASSET_CLASS_CODE", accepted_classes),
        _accepted("SECURITY_TYPE accepted", "Validity", mart, "SECURITY_TYPE", ACCEPTED_SECURITY_TYPES),
        _accepted("STATUS accepted", "Validity", mart, "STATUS", ACCEPTED_STATUSES),
        _agg("no source naming in ASSET_CLASS", "Business Rule", mart,
             lambda: q.pattern_hits("ASSET_CLASS", CLASS_LEAK_PATTERNS)),
        _agg("no source naming in SECURITY_TYPE", "Business Rule", mart,
             lambda: q.pattern_hits("SECURITY_TYPE", TYPE_LEAK_PATTERNS)),
    ]
    return out


def reconciliation_checks(mart: DataFrame, raw: DataFrame, staged: DataFrame) -> list[Check]:
    missing = Lazily(lambda: q.missing_keys(made(raw), made(mart), "sec_id", "SECURITY_ID"))
    orphans = Lazily(lambda: q.missing_keys(made(mart), made(raw), "SECURITY_ID", "sec_id"))
    return [
        count_difference("mart rows equal source rows", "Reconciliation", mart, raw),
        count_difference("mart rows equal staged rows", "Reconciliation", mart, staged),
        _agg("no source security missing from mart", "Reconciliation", missing, q.rows_missing),
        _agg("no mart security without a source", "Reconciliation", orphans, q.rows_missing),
    ]


def frames(layers: Layers) -> dict[str, Lazily]:
    """The layers as the checks read them. One that can't be read or built is an
    error of its own checks only."""
    names = ["securities", "asset_classes", "classifications", "delivered_securities", "staged_classes", "class_map", "strategy_map", "mart"]
    return {name: Lazily(partial(getattr, layers, name)) for name in names}


def suites(layers: Layers, given: dict[str, Lazily] | None = None) -> dict[str, list[Check]]:
    """The seven standard suites over one build."""
    f = given or frames(layers)
    return {
        "raw_securities": raw_securities_checks(f["securities"]),
        "raw_asset_classes": raw_asset_class_checks(f["asset_classes"]),
        "staging": staging_checks(f["delivered_securities"], f["securities"]),
        "class_map": class_map_checks(f["class_map"]),
        "strategy_map": strategy_map_checks(f["strategy_map"]),
        "mart": mart_checks(f["mart"]),
        "reconciliation": reconciliation_checks(f["mart"], f["securities"], f["delivered_securities"]),
    }


def _repeated_values(df: DataFrame | Lazily, col: str) -> Lazily:
    """One row per non-null value seen more than once."""
    return Lazily(lambda: q.duplicate_keys(made(df), col))


def source_tests(layers: Layers, given: dict[str, Lazily] | None = None) -> list[Check]:
    """Declared tests of the three raw sources."""
    f = given or frames(layers)
    s, a, c = f["securities"], f["asset_classes"], f["classifications"]
    return [
        Check("unique_securities_sec_id", "declared", frame=_repeated_values(s, "sec_id"), expr=lambda d: q.row_count()),
        Check("not_null_securities_sec_id", "declared", frame=s, expr=lambda d: q.null_count("sec_id")),
        Check("unique_asset_classes_asset_cls_code", "declared", frame=_repeated_values(a, "asset_cls_code"),
              expr=lambda d: q.row_count()),
        Check("not_null_asset_classes_asset_cls_code", "declared", frame=a, expr=lambda d: q.null_count("asset_cls_code")),
        Check("not_null_security_classifications_sec_id", "declared", frame=c, expr=lambda d: q.null_count("sec_id")),
    ]


def model_tests(layers: Layers, accepted_classes: list[str] = ACCEPTED_CLASS_CODES,
                given: dict[str, Lazily] | None = None) -> list[Check]:
    """Declared tests of the staged, mapped and mart models, including the
    severity-tagged expression rules and the equal-row-count rule."""
    f = given or frames(layers)
    ss, sc, l1, mart = f["delivered_securities"], f["staged_classes"], f["class_map"], f["mart"]

    def unique(model, df, col):
        return Check(f"unique_{model}_{col.lower()}", "declared", frame=_repeated_values(df, col),
                     expr=lambda d: q.row_count())

    def not_null(model, df, col):
        return Check(f"not_null_{model}_{col.lower()}", "declared", frame=df, expr=lambda d: q.null_count(col))

    def accepted(model, df, col, values):
        return _accepted(f"accepted_values_{model}_{col.lower()}", "declared", df, col, values)

    return [
        unique("stg_securities", ss, "security_id"),
        not_null("stg_securities", ss, "security_id"),
        not_null("stg_securities", ss, "asset_class_code"),
        unique("stg_asset_classes", sc, "asset_class_code"),
        not_null("stg_asset_classes", sc, "asset_class_code"),
        not_null("stg_asset_classes", sc, "asset_class_name"),
        unique("class_map", l1, "source_asset_class_code"),
        not_null("class_map", l1, "source_asset_class_code"),
        not_null("class_map", l1, "target_asset_class"),
        not_null("class_map", l1, "target_asset_class_code"),
        accepted("class_map", l1, "mapping_method", L1_METHODS),
        unique("mart_securities", mart, "SECURITY_ID"),
        not_null("mart_securities", mart, "SECURITY_ID"),
        Check("not_empty_string_mart_securities_cusip", "declared", frame=mart,
              expr=lambda d: q.blank_count("CUSIP")),
        not_null("mart_securities", mart, "SECURITY_NAME"),
        not_null("mart_securities", mart, "ASSET_CLASS_CODE"),
        accepted("mart_securities", mart, "ASSET_CLASS_CODE", accepted_classes),
        not_null("mart_securities", mart, "ASSET_CLASS"),
        not_null("mart_securities", mart, "SECURITY_TYPE"),
        accepted("mart_securities", mart, "SECURITY_TYPE", ACCEPTED_SECURITY_TYPES),
        accepted("mart_securities", mart, "STATUS", ACCEPTED_STATUSES),
        accepted("mart_securities", mart, "_L1_MAPPING_METHOD", L1_METHODS),
        Check("expression_is_true_mart_securities_asset_class_code_is_not_null", "declared", frame=mart,
              expr=lambda d: q.violations(F.col("ASSET_CLASS_CODE").isNotNull()), severity="error"),
        Check("expression_is_true_class_map_mapping_method_not_fallback", "declared", frame=l1,
              expr=lambda d: q.violations(F.col("mapping_method") != "FALLBACK"), severity="warn"),
        count_difference("equal_rowcount_mart_securities_stg_securities", "declared", mart, ss),
    ]


def declared_tests(spark: SparkSession, layers: Layers) -> DataFrame:
    """All thirty declared tests: test_name, failures, severity, status."""
    f = frames(layers)
    res = run_checks(spark, "declared", source_tests(layers, f) + model_tests(layers, given=f))
    return res.select(F.col("check_name").alias("test_name"), F.col("observed").alias("failures"),
                      "severity", "status")


def as_results(res: DataFrame, runner: str, run_id: int, run_started_at: datetime) -> DataFrame:
    """Suite or declared results in the shape of the results history."""
    suite = F.lit(None).cast("string") if runner == "declared" else F.col("suite")
    category = F.lit(None).cast("string") if runner == "declared" else F.col("category")
    return res.select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(run_started_at).cast("timestamp").alias("run_started_at"),
        F.lit(runner).alias("runner"),
        suite.alias("suite"),
        F.col("check_name"),
        category.alias("check_category"),
        F.col("status"),
        F.col("observed").cast("long").alias("failures"),
        F.col("elapsed").cast("double").alias("execution_time"),
        F.col("message"),
    )


def validate_layers(spark: SparkSession, layers: Layers, run_id: int, run_started_at: datetime) -> DataFrame:
    """Every declared test and all seven suites, one history row per check.
    Checks on the same layer, declared or suite, share one scan."""
    f = frames(layers)
    res = run_suites(spark, {"declared": source_tests(layers, f) + model_tests(layers, given=f)} | suites(layers, f))
    declared = as_results(res.where(F.col("suite") == "declared"), "declared", run_id, run_started_at)
    suite_rows = as_results(res.where(F.col("suite") != "declared"), "suite", run_id, run_started_at)
    return declared.unionByName(suite_rows)
