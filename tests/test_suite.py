"""Fused check suites: pass, fail, error isolation, severity (rows made up for the tests)."""

from pyspark.sql import functions as F

from masterbridge.operators import checks as q
from masterbridge.operators.suite import Check, between, positive, run_checks, run_suite
from masterbridge.plans.validation import raw_securities_checks


def test_each_check_passes_and_fails(spark):
    clean = spark.createDataFrame([("a", "A"), ("b", "I")], "k string, f string")
    dirty = spark.createDataFrame([("a", "A"), ("a", "x"), (None, " a ")], "k string, f string")

    def checks(df):
        return [
            Check("k filled", "Completeness", frame=df, expr=lambda d: q.null_count("k")),
            Check("k unique", "Uniqueness", frame=df, expr=lambda d: q.rows_minus_distinct("k")),
            Check("f valid", "Validity", frame=df, expr=lambda d: q.distinct_outside("f", ["A", "I"])),
            Check("volume", "Volume", frame=df, expr=lambda d: q.row_count(), passes=between(1, 2)),
            Check("k present", "Schema", schema_value=lambda: int(q.column_exists(df, "K")), passes=positive),
        ]

    ok = {r.check_name: (r.status, r.observed) for r in run_suite(spark, "s", checks(clean)).collect()}
    bad = {r.check_name: (r.status, r.observed) for r in run_suite(spark, "s", checks(dirty)).collect()}
    assert all(v[0] == "pass" for v in ok.values())
    assert bad == {"k filled": ("fail", 1), "k unique": ("fail", 2), "f valid": ("fail", 2),
                   "volume": ("fail", 3), "k present": ("pass", 1)}


def test_missing_column_errors_without_stopping_the_rest(spark):
    raw = spark.createDataFrame([("S1", "A")], "sec_id string, status_flag string")
    got = {r.check_name: (r.status, r.observed) for r in run_suite(spark, "raw", raw_securities_checks(raw)).collect()}
    assert got["sec_name present"] == ("fail", 0)
    assert got["sec_id has no nulls"] == ("pass", 0)
    assert got["status_flag within A or I"] == ("pass", 0)
    assert len(got) == 11


def test_runtime_failure_is_isolated(spark):
    df = spark.createDataFrame([("x",)], "c string")
    checks = [
        Check("fine", "Other", frame=df, expr=lambda d: q.row_count(), passes=positive),
        Check("boom", "Other", frame=df, expr=lambda d: F.sum(F.col("c").cast("int"))),
    ]
    spark.conf.set("spark.sql.ansi.enabled", "true")
    got = {r.check_name: r.status for r in run_suite(spark, "s", checks).collect()}
    assert got == {"fine": "pass", "boom": "error"}


def test_warn_severity(spark):
    df = spark.createDataFrame([("FALLBACK",)], "m string")
    res = run_checks(spark, "d", [Check("no fallback", "declared", frame=df, severity="warn",
                                        expr=lambda d: q.violations(F.col("m") != "FALLBACK"))]).collect()
    assert res[0].status == "warn" and res[0].observed == 1


def test_share_limit_boundaries(spark):
    exact = spark.createDataFrame([("FALLBACK",)] + [("DIRECT",)] * 4, "m string")
    empty = spark.createDataFrame([], "m string")
    over = spark.createDataFrame([("FALLBACK",), ("DIRECT",)], "m string")
    expr = q.share_exceeds(F.col("m") == "FALLBACK", 0.2)
    assert [df.agg(expr).first()[0] for df in (exact, empty, over)] == [0, 0, 1]


def test_validate_all_layers_reports_every_check(spark):
    from conftest import data_dir
    from masterbridge.plans.check_jobs import validate_all_layers

    res = validate_all_layers(spark, f"{data_dir()}/sf0.001")
    per_runner = {r.runner: r["count"] for r in res.groupBy("runner").count().collect()}
    assert per_runner == {"declared": 30, "suite": 59}
    per_suite = {r.suite: r["count"] for r in res.where("runner = 'suite'").groupBy("suite").count().collect()}
    assert per_suite == {"raw_securities": 11, "raw_asset_classes": 7, "staging": 7, "class_map": 6,
                         "strategy_map": 5, "mart": 19, "reconciliation": 4}
    assert res.where("status = 'error'").count() == 0
