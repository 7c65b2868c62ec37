"""Declared tests and schema checks, cross-checked against separate jobs whose
results are themselves checked by reference SQL."""

from conftest import data_dir
from masterbridge.operators import checks as q
from masterbridge.plans import check_jobs


def test_declared_tests_agree_with_standalone_checks(spark):
    sf = f"{data_dir()}/sf0.01"
    declared = {r.test_name: (r.failures, r.severity, r.status) for r in check_jobs.declared_schema_tests(spark, sf).collect()}
    assert len(declared) == 30
    dups = {}
    for r in check_jobs.duplicate_keys(spark, sf).collect():
        dups[r.table_name] = dups.get(r.table_name, 0) + 1
    assert declared["unique_securities_sec_id"][0] == dups.get("securities", 0)
    assert declared["unique_asset_classes_asset_cls_code"][0] == dups.get("asset_classes", 0)
    nulls = {(r.table_name, r.column_name): r.null_count for r in check_jobs.key_null_counts(spark, sf).collect()}
    assert declared["not_null_securities_sec_id"][0] == nulls[("securities", "sec_id")]
    assert declared["not_null_stg_securities_asset_class_code"][0] == nulls[("stage_securities", "asset_class_code")]
    assert declared["not_null_stg_asset_classes_asset_class_name"][0] == nulls[("stage_asset_classes", "asset_class_name")]
    outside = {}
    for r in check_jobs.mart_values_outside_set(spark, sf).collect():
        outside[r.column_name] = outside.get(r.column_name, 0) + 1
    assert declared["accepted_values_mart_securities_asset_class_code"][0] == outside.get("ASSET_CLASS_CODE", 0)
    assert declared["accepted_values_mart_securities_status"][0] == outside.get("STATUS", 0)
    rules = {r.rule: r.violations for r in check_jobs.mart_business_rules(spark, sf).collect()}
    assert declared["expression_is_true_mart_securities_asset_class_code_is_not_null"][0] == rules["asset_class_resolved"]
    fallback = check_jobs.fallback_share_check(spark, sf).first()
    warn = declared["expression_is_true_class_map_mapping_method_not_fallback"]
    assert warn[0] == fallback.fallback and warn[1] == "warn" and warn[2] == ("warn" if fallback.fallback else "pass")
    counts = {(r.left_name, r.right_name): (r.left_rows, r.right_rows)
              for r in check_jobs.row_count_reconciliation(spark, sf).collect()}
    a, b = counts[("build_security_mart", "stage_securities")]
    assert declared["equal_rowcount_mart_securities_stg_securities"][0] == abs(a - b)
    for failures, severity, status in declared.values():
        assert status == ("pass" if failures == 0 else ("warn" if severity == "warn" else "fail"))


def test_column_types_by_substring(spark):
    sf = f"{data_dir()}/sf0.001"
    got = {r.column_name: (r.actual_type, r.status) for r in check_jobs.check_column_types(spark, sf).collect()}
    assert got["security_id"] == ("string", "pass")
    assert got["coupon_rate"] == ("decimal(10,6)", "pass")
    assert got["loaded_at"] == ("timestamp_ntz", "pass")
    df = spark.createDataFrame([(1,)], "Security_ID int")
    assert q.type_name(df, "security_id") == "int" and not q.type_matches("int", "varchar")
    assert q.type_name(df, "maturity_date") is None and not q.type_matches(None, "date")
    assert q.type_matches("int", "integer")


def test_custom_sql_check_reads_built_layers(spark):
    sf = f"{data_dir()}/sf0.01"
    got = check_jobs.custom_sql_check(spark, sf, "SELECT count(*) FROM mart WHERE ASSET_CLASS_CODE IS NULL",
                                      "mart rows without a class").first()
    rules = {r.rule: r.violations for r in check_jobs.mart_business_rules(spark, sf).collect()}
    assert got.observed == rules["asset_class_resolved"] and got.status == ("pass" if got.observed == 0 else "fail")
    empty = check_jobs.custom_sql_check(spark, sf, "SELECT 1 FROM securities WHERE 1 = 0").first()
    broken = check_jobs.custom_sql_check(spark, sf, "SELECT count(*) FROM no_such_table").first()
    assert empty.status == "error" and broken.status == "error" and broken.message
