"""Checks of published layers in isolation, and runs that are kept and compared.

Tables are made up, or copies of the given ones without a column."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from masterbridge.operators.suite import distinct_counts
from masterbridge.plans.check_jobs import suite_reconciliation, suite_staging, validate_published_layers
from masterbridge.plans.history import load_history
from masterbridge.plans.validation_runs import compare_with_earlier, record_validation_run
from masterbridge.sources.schemas import TEST_RESULTS_SCHEMA

TABLES = ["securities", "asset_classes", "security_classifications", "class_crosswalk", "strategy_crosswalk",
          "published_class_map", "published_strategy_map", "published_mart", "test_results"]


def outcome(df):
    return {(r.suite, r.check_name): (r.status, r.observed) for r in df.collect()}


def without(spark, folder, table, column):
    for name in TABLES:
        df = spark.read.parquet(f"{data_dir()}/sf0.001/{name}.parquet")
        (df.drop(column) if name == table else df).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def whole(spark):
    return outcome(validate_published_layers(spark, f"{data_dir()}/sf0.001"))


@pytest.mark.parametrize(("table", "column", "errors"), [
    ("securities", "cusip_num", set()),
    ("securities", "asset_cls_code", {("staging", "asset_class_code has no nulls"), ("staging", "codes are upper case")}),
    ("securities", "sec_id", {("raw_securities", "sec_id has no nulls"), ("raw_securities", "sec_id has no repeats"),
                              ("staging", "security_id has no nulls"), ("staging", "security_id has no repeats"),
                              ("reconciliation", "no source security missing from mart"), ("reconciliation", "no mart security without a source")}),
    ("published_mart", "SECURITY_ID", {("mart", "SECURITY_ID has no nulls"), ("mart", "SECURITY_ID has no repeats"),
                                       ("reconciliation", "no source security missing from mart"), ("reconciliation", "no mart security without a source")}),
    ("published_class_map", "mapping_method", {("class_map", "method within known set"), ("class_map", "fallback share at most a fifth")}),
])
def test_only_checks_of_a_missing_column_are_errors(spark, scratch_dir, whole, table, column, errors):
    got = outcome(validate_published_layers(spark, without(spark, f"{scratch_dir}/t", table, column)))
    assert len(whole) == 59 and got.keys() == whole.keys()
    assert {k for k, (status, observed) in got.items() if status == "error" and observed is None} == errors
    changed = {k for k in got if got[k] != whole[k]} - errors
    assert changed <= {(s, f"{column} present") for s in ("raw_securities", "mart")}


def test_suites_of_a_build_report_errors_too(spark, scratch_dir):
    folder = without(spark, f"{scratch_dir}/t", "securities", "cusip_num")
    assert "error" not in {s for s, _ in outcome(suite_staging(spark, folder)).values()}
    assert [r.status for r in suite_reconciliation(spark, folder).collect()] == ["error"] * 4  # no mart can be built


def test_distinct_counts_in_one_pass(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2), ("", 2)], "k string, v int")
    counted = [F.col("k"), F.col("v"), F.when(F.col("k") == "z", F.col("v"))]
    assert distinct_counts(df, counted) == [2, 2, 0]
    assert distinct_counts(df.limit(0), counted) == [0, 0, 0]


def results(spark, *rows):
    """(run, day, check, status) of one suite."""
    return spark.createDataFrame([(run, datetime(2026, 5, day), "suite", "s", check, "c", status, 0, 1.0, None) for run, day, check, status in rows], TEST_RESULTS_SCHEMA)


def test_each_check_is_compared_with_the_newest_run_that_holds_it(spark):
    history = results(spark, (1, 1, "a", "pass"), (1, 1, "b", "fail"), (1, 1, "gone", "pass"), (2, 2, "a", "fail"), (7, 1, "c", "pass"), (3, 2, "c", None), (9, 9, "b", "pass"))
    run = results(spark, (5, 3, "a", "fail"), (5, 3, "b", "pass"), (5, 3, "c", "pass"), (5, 3, "d", "pass"))
    got = {r.check_name: (r.previous_run_id, r.previous_status, r.change) for r in compare_with_earlier(run, history).collect()}
    assert got == {"a": (2, "fail", "same"), "b": (1, "fail", "mended"), "c": (3, None, "mended"), "d": (None, None, "new")}


def test_runs_are_kept(spark, scratch_dir):
    source = f"{data_dir()}/sf0.001"
    delivered = load_history(spark, source)
    runs = {r[0] for r in delivered.select("run_id").distinct().collect()}
    rows = delivered.count()
    first = record_validation_run(spark, source, scratch_dir).collect()
    second = record_validation_run(spark, source, scratch_dir).collect()
    assert len(first) == len(second) == 59
    assert {r.previous_run_id for r in second} == {max(runs) + 1} and {r.change for r in second} == {"same"}
    kept = load_history(spark, scratch_dir)
    assert {r[0] for r in kept.select("run_id").distinct().collect()} == runs | {max(runs) + 1, max(runs) + 2}
    assert kept.count() == rows + 2 * 59
    again = record_validation_run(spark, source, scratch_dir, run_id=max(runs) + 2).collect()
    assert load_history(spark, scratch_dir).count() == rows + 2 * 59 and {r.previous_run_id for r in again} == {max(runs) + 1}
