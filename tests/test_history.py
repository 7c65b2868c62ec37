"""Results-history analytics on validation runs made up for the tests."""

from datetime import datetime

from masterbridge.plans.history import categorize, pass_rate, report, slowest_checks, status_history, verdicts
from masterbridge.sources.schemas import TEST_RESULTS_SCHEMA


def results(spark, rows):
    full = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], 0, r[7], None) for r in rows]
    return spark.createDataFrame(full, TEST_RESULTS_SCHEMA)


T1, T2 = datetime(2026, 1, 1), datetime(2026, 2, 1)


def test_pass_rate_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 16), (0, 0), (2, 3)], "p long, t long")
    assert [r[0] for r in df.select(pass_rate(df.p, df.t)).collect()] == [6.3, 0.0, 66.7]


def test_verdicts_ignore_warnings_and_errors(spark):
    h = results(spark, [(1, T1, "suite", "s", "a", "X", "pass", 1.0), (1, T1, "suite", "s", "b", "X", "warn", 2.0),
                        (1, T1, "suite", "s", "c", "X", "PASS", 3.0), (2, T2, "suite", "s", "a", "X", "fail", 1.0)])
    got = {r.run_id: (r.total, r.passed, r.failed, r.verdict) for r in verdicts(h).collect()}
    assert got == {1: (3, 1, 0, "PASSED"), 2: (1, 0, 1, "FAILED")}
    rep = {r.runner: (r.run_id, r.errored, r.verdict) for r in report(h).collect()}
    assert rep == {"suite": (2, 0, "FAILED")}


def test_declared_categories_first_rule_wins(spark):
    h = results(spark, [(1, T1, "declared", None, "expression_not_null_x", None, "pass", 1.0),
                        (1, T1, "declared", None, "relationships_to_securities_y", None, "pass", 1.0),
                        (1, T1, "suite", "s", "z", None, "pass", 1.0)])
    got = {r.check_name: r.category for r in categorize(h).collect()}
    assert got == {"expression_not_null_x": "Completeness", "relationships_to_securities_y": "Referential Integrity", "z": None}


def test_status_history_and_slowest(spark):
    h = results(spark, [(1, T1, "suite", None, "a", "X", "pass", 1.0), (2, T2, "suite", None, "a", "X", None, 5.0),
                        (3, datetime(2026, 3, 1), "suite", None, "a", "X", None, 2.0)])
    got = status_history(h).collect()[0]
    assert (got.runs, got.failed_runs, got.status_changes, got.last_status, got.last_run_id) == (3, 0, 1, None, 3)
    top = [(r.run_id, r["rank"]) for r in slowest_checks(h, 5).collect()]
    assert sorted(top) == [(1, 1), (2, 1), (3, 1)]
