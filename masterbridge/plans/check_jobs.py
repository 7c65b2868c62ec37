"""Single checks as jobs: each reads a source folder and returns its findings.

Row-level checks are aggregates over one scan per table; listings of
offending values are grouped aggregates. Schema checks read no data.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.operators import checks as q
from masterbridge.operators.suite import run_suite, run_suites
from masterbridge.plans import validation as v
from masterbridge.plans.layers import PublishedLayers, build_layers
from masterbridge.plans.staging import stage_delivered, stage_securities
from masterbridge.sources import read_as_delivered, read_source
from masterbridge.sources.schemas import (
    ACCEPTED_CLASS_CODES,
    ACCEPTED_SECURITY_TYPES,
    ACCEPTED_STATUSES,
    L1_METHODS,
    MART_CONTRACT,
)


def _status(ok: Column, fail: str = "fail") -> Column:
    return F.when(ok, F.lit("pass")).otherwise(F.lit(fail))


def _unpivot(df: DataFrame, rows: list[dict[str, Column]]) -> DataFrame:
    """Turn one aggregate row into several rows (one struct per output row)."""
    structs = [F.struct(*[c.alias(k) for k, c in r.items()]) for r in rows]
    return df.select(F.inline(F.array(*structs)))


# Columns the later layers need in the raw tables.
REQUIRED_RAW_COLUMNS = {
    "securities": ["sec_id", "sec_name", "asset_cls_code", "cusip_num", "isin_code", "sub_asset_cls_code",
                   "status_flag"],
    "asset_classes": ["asset_cls_code", "asset_cls_name", "parent_cls_code", "hierarchy_level"],
}


def check_columns_exist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw columns present, names compared ignoring case (schema only)."""
    rows = []
    for table, cols in REQUIRED_RAW_COLUMNS.items():
        df = read_as_delivered(spark, table, source_dir)
        for c in cols:
            present = q.column_exists(df, c)
            rows.append((table, c, present, "pass" if present else "fail"))
    schema = "table_name string, column_name string, present boolean, status string"
    return spark.createDataFrame(rows, schema)


EXPECTED_STAGED_TYPES = [
    ("security_id", "varchar"), ("maturity_date", "date"), ("coupon_rate", "decimal"),
    ("latest_price", "decimal"), ("is_active", "boolean"), ("loaded_at", "timestamp"),
]


def check_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged column types by a case-insensitive substring test (schema only)."""
    staged = stage_securities(read_source(spark, "securities", source_dir))
    rows = []
    for col, expected in EXPECTED_STAGED_TYPES:
        actual = q.type_name(staged, col)
        rows.append((col, expected, actual, "pass" if q.type_matches(actual, expected) else "fail"))
    return spark.createDataFrame(rows, "column_name string, expected string, actual_type string, status string")


def key_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of key and required columns, raw and staged."""
    layers_raw = {
        "securities": (read_source(spark, "securities", source_dir), ["sec_id"]),
        "asset_classes": (read_source(spark, "asset_classes", source_dir), ["asset_cls_code"]),
        "security_classifications": (read_source(spark, "security_classifications", source_dir), ["sec_id"]),
    }
    lay = build_layers(spark, source_dir)
    staged = {
        "stage_securities": (lay.staged_securities, ["security_id", "asset_class_code"]),
        "stage_asset_classes": (lay.staged_classes, ["asset_class_code", "asset_class_name"]),
    }
    parts = []
    for table, (df, cols) in (layers_raw | staged).items():
        agg = df.agg(*[q.null_count(c).alias(f"n{i}") for i, c in enumerate(cols)])
        parts.append(_unpivot(agg, [
            {"table_name": F.lit(table), "column_name": F.lit(c), "null_count": F.col(f"n{i}"),
             "status": _status(F.col(f"n{i}") == 0)} for i, c in enumerate(cols)]))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows minus distinct non-null values per key, raw through mart."""
    lay = build_layers(spark, source_dir)
    pairs = [
        ("securities", lay.securities, "sec_id"),
        ("asset_classes", lay.asset_classes, "asset_cls_code"),
        ("stage_securities", lay.staged_securities, "security_id"),
        ("map_asset_class", lay.class_map, "source_asset_class_code"),
        ("map_strategy", lay.strategy_map, "security_id"),
        ("build_security_mart", lay.mart, "SECURITY_ID"),
    ]
    parts = []
    for table, df, col in pairs:
        agg = df.agg(q.rows_minus_distinct(col).alias("v"))
        parts.append(agg.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                F.col("v").alias("violations"), _status(F.col("v") == 0).alias("status")))
    return _union(parts)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null raw keys delivered more than once, compared exactly."""
    parts = []
    for table, col in [("securities", "sec_id"), ("asset_classes", "asset_cls_code")]:
        dup = q.duplicate_keys(read_source(spark, table, source_dir).select(col), col)
        parts.append(dup.select(F.lit(table).alias("table_name"), F.col(col).alias("key_value"), "occurrences"))
    return _union(parts)


def _values_outside(df: DataFrame, table: str | None, specs: list[tuple[str, list[str]]],
                    count_as: str) -> DataFrame:
    """One pass: (column, value) pairs outside their accepted sets, counted."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                               (~F.col(c).isin(vals)).alias("outside")) for c, vals in specs])
    exploded = df.select(F.inline(pairs)).where(F.col("outside"))
    out = exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(count_as))
    if table is not None:
        out = out.select(F.lit(table).alias("table_name"), "column_name", "value", count_as)
    return out


def raw_flag_values_outside_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw status and active flags outside A/I and Y/N, exact text."""
    sec = _values_outside(read_source(spark, "securities", source_dir), "securities",
                          [("status_flag", ["A", "I"])], "rows")
    cls = _values_outside(read_source(spark, "asset_classes", source_dir), "asset_classes",
                          [("is_active", ["Y", "N"])], "rows")
    return sec.unionByName(cls)


def mart_values_outside_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart values outside the target's accepted lists, with row counts."""
    mart = build_layers(spark, source_dir).mart
    return _values_outside(mart, None, [
        ("ASSET_CLASS_CODE", ACCEPTED_CLASS_CODES), ("SECURITY_TYPE", ACCEPTED_SECURITY_TYPES),
        ("STATUS", ACCEPTED_STATUSES), ("_L1_MAPPING_METHOD", L1_METHODS)], "rows")


def blank_security_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart security names that are empty or all blanks."""
    agg = build_layers(spark, source_dir).mart.agg(q.blank_count("SECURITY_NAME").alias("violations"))
    return agg.select("violations", _status(F.col("violations") == 0).alias("status"))


def mart_business_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every security has a class (error); none came from the fallback tier (warn)."""
    mart = build_layers(spark, source_dir).mart
    agg = mart.agg(q.null_count("ASSET_CLASS_CODE").alias("a"),
                   F.count_if(F.col("_L1_MAPPING_METHOD") == "FALLBACK").alias("b"))
    return _unpivot(agg, [
        {"rule": F.lit("asset_class_resolved"), "severity": F.lit("error"), "violations": F.col("a"),
         "status": _status(F.col("a") == 0)},
        {"rule": F.lit("no_fallback_mapping"), "severity": F.lit("warn"), "violations": F.col("b"),
         "status": _status(F.col("b") == 0, "warn")},
    ])


def source_volume_check(spark: SparkSession, source_dir: str, lo: int = v.VOLUME_BOUNDS[0],
                        hi: int = v.VOLUME_BOUNDS[1]) -> DataFrame:
    """Raw feed row count within inclusive bounds."""
    agg = read_source(spark, "securities", source_dir).agg(q.row_count().alias("row_count"))
    return agg.select("row_count", F.lit(lo).cast("long").alias("lo"), F.lit(hi).cast("long").alias("hi"),
                      _status(F.col("row_count").between(lo, hi)).alias("status"))


def row_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts compared between layers, raw feed to mart."""
    lay = build_layers(spark, source_dir)
    frames = {"securities": lay.securities, "stage_securities": lay.staged_securities,
              "build_security_mart": lay.mart, "map_strategy": lay.strategy_map}
    # One-row counts side by side (each side is a single aggregate row).
    counts = None
    for name, df in frames.items():
        c = df.agg(q.row_count().alias(f"n_{name}"))
        counts = c if counts is None else counts.crossJoin(c)
    pairs = [("stage_securities", "securities"), ("build_security_mart", "securities"),
             ("build_security_mart", "stage_securities"), ("map_strategy", "stage_securities")]
    return _unpivot(counts, [
        {"left_name": F.lit(a), "right_name": F.lit(b), "left_rows": F.col(f"n_{a}"),
         "right_rows": F.col(f"n_{b}"), "status": _status(F.col(f"n_{a}") == F.col(f"n_{b}"))}
        for a, b in pairs])


def source_naming_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart class names and types matching source-naming patterns (SQL LIKE)."""
    mart = build_layers(spark, source_dir).mart
    agg = mart.agg(q.pattern_hits("ASSET_CLASS", v.CLASS_LEAK_PATTERNS).alias("a"),
                   q.pattern_hits("SECURITY_TYPE", v.TYPE_LEAK_PATTERNS).alias("b"))
    return _unpivot(agg, [
        {"column_name": F.lit("ASSET_CLASS"), "violations": F.col("a"), "status": _status(F.col("a") == 0)},
        {"column_name": F.lit("SECURITY_TYPE"), "violations": F.col("b"), "status": _status(F.col("b") == 0)},
    ])


def custom_sql_check(spark: SparkSession, source_dir: str, query: str | None = None,
                     description: str = "raw securities delivered without an id") -> DataFrame:
    """Run a SQL check over the raw tables (exposed as views under their
    names) and, when the query names them, the built layers (`stg_securities`,
    `stg_asset_classes`, `class_map`, `strategy_map`, `mart`); it passes when
    its first returned value is 0. A query that returns no rows, or fails, is
    an error."""
    for t in ["securities", "asset_classes", "security_classifications", "class_crosswalk",
              "strategy_crosswalk"]:
        read_source(spark, t, source_dir).createOrReplaceTempView(t)
    sql = query or "SELECT count(*) FROM securities WHERE sec_id IS NULL"
    layer_views = ["stg_securities", "stg_asset_classes", "class_map", "strategy_map", "mart"]
    if any(re.search(rf"\b{v}\b", sql, re.I) for v in layer_views):
        lay = build_layers(spark, source_dir)
        for v, df in zip(layer_views, [lay.staged_securities, lay.staged_classes, lay.class_map,
                                       lay.strategy_map, lay.mart]):
            df.createOrReplaceTempView(v)
    try:
        first = spark.sql(sql).limit(1).collect()
        value = None if not first else first[0][0]
        if isinstance(value, str):
            raise ValueError(f"the check returned text: {value[:100]}")
        status = "error" if not first else ("pass" if value == 0 else "fail")
        error = None
    except Exception as exc:
        value, status, error = None, "error", str(exc).splitlines()[0]
    observed = None if value is None else int(value)
    return spark.createDataFrame(
        [(description, sql, observed, status, error)],
        "description string, query string, observed bigint, status string, message string")


def staged_code_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged currency codes of 3 characters and country codes of 2."""
    staged = stage_securities(read_source(spark, "securities", source_dir))
    agg = staged.agg(q.length_mismatch("currency_iso", 3).alias("a"), q.length_mismatch("country_iso", 2).alias("b"))
    return _unpivot(agg, [
        {"column_name": F.lit("currency_iso"), "expected_length": F.lit(3), "violations": F.col("a"),
         "status": _status(F.col("a") == 0)},
        {"column_name": F.lit("country_iso"), "expected_length": F.lit(2), "violations": F.col("b"),
         "status": _status(F.col("b") == 0)},
    ])


def staged_codes_uppercase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged class codes equal to their upper case."""
    staged = stage_securities(read_source(spark, "securities", source_dir))
    agg = staged.agg(q.not_uppercase("asset_class_code").alias("violations"))
    return agg.select("violations", _status(F.col("violations") == 0).alias("status"))


def fallback_share_check(spark: SparkSession, source_dir: str, limit: float = v.FALLBACK_LIMIT) -> DataFrame:
    """Share of level-1 mappings from the fallback tier, at most `limit`."""
    m = build_layers(spark, source_dir).class_map
    agg = m.agg(q.row_count().alias("total"),
                F.count_if(F.col("mapping_method") == "FALLBACK").alias("fallback"),
                q.share(F.col("mapping_method") == "FALLBACK").alias("share"))
    return agg.select("total", "fallback", "share",
                      _status(~F.coalesce(F.col("share") > limit, F.lit(False))).alias("status"))


def source_missing_from_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows with no mart row of the same id (NULL ids count)."""
    lay = build_layers(spark, source_dir)
    agg = q.missing_keys(lay.securities, lay.mart, "sec_id", "SECURITY_ID").agg(q.rows_missing().alias("violations"))
    return agg.select("violations", _status(F.col("violations") == 0).alias("status"))


def mart_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart rows with no raw row of the same id (NULL ids count)."""
    lay = build_layers(spark, source_dir)
    agg = q.missing_keys(lay.mart, lay.securities, "SECURITY_ID", "sec_id").agg(q.rows_missing().alias("violations"))
    return agg.select("violations", _status(F.col("violations") == 0).alias("status"))


def classification_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classification ids that no securities row carries, with row counts."""
    cls = read_source(spark, "security_classifications", source_dir).where(F.col("sec_id").isNotNull())
    ids = read_source(spark, "securities", source_dir).select("sec_id").where(F.col("sec_id").isNotNull()).distinct()
    per_id = cls.groupBy("sec_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_id.join(ids, "sec_id", "left_anti")


def mart_width_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart text longer than the contract's declared widths (never truncated)."""
    mart = build_layers(spark, source_dir).mart
    widths = [(name, w) for name, _, w in MART_CONTRACT if w]
    aggs = []
    for i, (name, w) in enumerate(widths):
        aggs += [F.max(F.length(name)).alias(f"m{i}"), q.longer_than(name, w).alias(f"v{i}")]
    return _unpivot(mart.agg(*aggs), [
        {"column_name": F.lit(name), "width": F.lit(w), "max_length": F.col(f"m{i}").cast("int"),
         "violations": F.col(f"v{i}")} for i, (name, w) in enumerate(widths)])


def suite_raw_securities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw securities suite (eleven checks)."""
    return run_suite(spark, "raw_securities", v.raw_securities_checks(read_as_delivered(spark, "securities", source_dir)))


def suite_raw_asset_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw asset-class suite (seven checks)."""
    return run_suite(spark, "raw_asset_classes", v.raw_asset_class_checks(read_as_delivered(spark, "asset_classes", source_dir)))


def suite_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged securities suite (seven checks)."""
    raw = read_as_delivered(spark, "securities", source_dir)
    return run_suite(spark, "staging", v.staging_checks(stage_delivered(raw), raw))


def suite_class_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """The level-1 class map suite (six checks)."""
    return run_suite(spark, "class_map", v.suites(build_layers(spark, source_dir))["class_map"])


def suite_strategy_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """The level-2 strategy map suite (five checks)."""
    return run_suite(spark, "strategy_map", v.suites(build_layers(spark, source_dir))["strategy_map"])


def suite_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart suite (nineteen checks)."""
    return run_suite(spark, "mart", v.suites(build_layers(spark, source_dir))["mart"])


def suite_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cross-layer reconciliation suite (four checks)."""
    return run_suite(spark, "reconciliation", v.suites(build_layers(spark, source_dir))["reconciliation"])


def source_schema_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five declared source tests: test_name, failures, status."""
    lay = build_layers(spark, source_dir)
    res = run_suite(spark, "declared", v.source_tests(lay))
    return res.select(F.col("check_name").alias("test_name"), F.col("observed").alias("failures"), "status")


def declared_schema_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """All thirty declared tests with severity and status."""
    return v.declared_tests(spark, build_layers(spark, source_dir))


def validate_all_layers(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Every declared test and every suite check, in the results-history shape.
    Each run gets an id of its own (the time in milliseconds) unless one is given."""
    lay = build_layers(spark, source_dir)
    started = datetime.now(timezone.utc)
    return v.validate_layers(spark, lay, run_id if run_id is not None else int(started.timestamp() * 1000), started)


def validate_published_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """All seven suites over the raw tables and the maps and mart as they were
    published (`published_*` tables in the same folder); nothing is rebuilt."""
    return run_suites(spark, v.suites(PublishedLayers(spark, source_dir))).select("suite", "check_name", "category", "status", "observed")
