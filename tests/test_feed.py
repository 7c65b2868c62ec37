"""Feed jobs on small made-up rows: master, quarantine, freshness, history."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from masterbridge.operators.checks import freshness
from masterbridge.plans.feed_jobs import quarantine
from masterbridge.plans.master import current_master
from masterbridge.plans.history import append_history
from masterbridge.sources.schemas import RAW_SCHEMAS, TEST_RESULTS_SCHEMA

NAMES = RAW_SCHEMAS["securities"].fieldNames()


def feed(spark, rows):
    """Raw feed rows given as dicts of the columns that matter (made up for the tests)."""
    return spark.createDataFrame([tuple(r.get(n) for n in NAMES) for r in rows], RAW_SCHEMAS["securities"])


def test_master_keeps_newest_version_and_ignores_late_rows(spark):
    rows = [
        {"sec_id": "S1", "sec_name": "old", "modify_ts": "2026-01-01 1:00:00", "_loaded_at": "2026-01-01 2:00:00"},
        {"sec_id": "S1", "sec_name": "new", "modify_ts": "2026-02-01 1:00:00", "_loaded_at": "2026-02-01 2:00:00"},
        {"sec_id": "S1", "sec_name": "late", "modify_ts": "2026-01-15 1:00:00", "_loaded_at": "2026-03-01 2:00:00"},
        {"sec_id": "S2", "sec_name": "only", "modify_ts": None, "_loaded_at": None},
        {"sec_id": None, "sec_name": "no id"},
        {"sec_id": "s1 ", "sec_name": "other id"},
    ]
    got = {r.sec_id: r.sec_name for r in current_master(feed(spark, rows)).collect()}
    assert got == {"S1": "new", "S2": "only", "s1 ": "other id"}


def test_quarantine_accounts_for_every_row(spark, scratch_dir):
    rows = [
        {"sec_id": "S1", "maturity_dt": "2030-01-01", "coupon_rate": "1.5"},
        {"sec_id": None},
        {"sec_id": "S3", "price_dt": "2026-02-30"},
        {"sec_id": "S4", "coupon_rate": "12345.1", "_loaded_at": "later"},
        {"sec_id": "S5", "_loaded_at": "2026-01-01 7:00:00"},
    ]
    out = quarantine(feed(spark, rows), scratch_dir)
    bad = {r.sec_id: r.reason for r in out["quarantined"].collect()}
    assert bad == {None: "null_id", "S3": "bad_price_dt", "S4": "bad_coupon_rate"}
    assert sorted(r.security_id for r in out["staged"].collect()) == ["S1", "S5"]


def test_freshness_thresholds(spark):
    as_of = datetime(2026, 1, 3, 0, 0)
    df = spark.createDataFrame([("2026-01-02 1:00:00",), ("2026-01-02 0:00:00",), ("2026-01-01 23:00:00",),
                                ("2026-01-01 0:00:00",), ("2025-12-31 23:00:00",), (None,)], "t string")
    df = df.select(F.col("t").cast("timestamp_ntz").alias("newest"))
    age, status = freshness("newest", as_of)
    got = [(r.a, r.s) for r in df.select(age.alias("a"), status.alias("s")).collect()]
    assert got == [(23.0, "pass"), (24.0, "pass"), (25.0, "warn"), (48.0, "warn"), (49.0, "error"), (None, "error")]


def test_history_append_is_idempotent(spark, scratch_dir):
    t = datetime(2026, 5, 1, 12, 0)
    rows = [(1, t, "suite", "s", "a", "X", "pass", 0, 1.0, None), (1, t, "suite", "s", "a", "X", "pass", 0, 1.0, None),
            (2, t, "suite", "s", "a", "X", "fail", 3, 2.0, "m")]
    results = spark.createDataFrame(rows, TEST_RESULTS_SCHEMA)
    path = f"{scratch_dir}/history"
    first = {r.run_id: r.rows_written for r in append_history(results, path).collect()}
    again = {r.run_id: r.rows_written for r in append_history(results, path).collect()}
    assert first == again == {1: 1, 2: 1}
    stored = Counter(r.run_id for r in spark.read.parquet(path).collect())
    assert stored == Counter({1: 1, 2: 1})
    third = spark.createDataFrame([(3, t, "declared", None, "b", None, "warn", 1, 0.5, None)], TEST_RESULTS_SCHEMA)
    append_history(third, path)
    assert Counter(r.run_id for r in spark.read.parquet(path).collect()) == Counter({1: 1, 2: 1, 3: 1})


def test_upsert_merges_into_an_existing_master(spark, scratch_dir):
    from masterbridge.plans.master import fold_into_master

    path = f"{scratch_dir}/master"
    first = [{"sec_id": "S1", "sec_name": "v1", "modify_ts": "2026-01-01 1:00:00", "_loaded_at": "2026-01-01 2:00:00"},
             {"sec_id": "S2", "sec_name": "only", "modify_ts": "2026-01-01 1:00:00", "_loaded_at": "2026-01-01 2:00:00"}]
    later = [{"sec_id": "S1", "sec_name": "v2", "modify_ts": "2026-02-01 1:00:00", "_loaded_at": "2026-02-01 2:00:00"},
             {"sec_id": "S2", "sec_name": "stale", "modify_ts": "2025-12-01 1:00:00", "_loaded_at": "2026-02-01 2:00:00"}]
    fold_into_master(feed(spark, first), path)
    merged = {r.sec_id: r.sec_name for r in fold_into_master(feed(spark, later), path).collect()}
    assert merged == {"S1": "v2", "S2": "only"}
    again = {r.sec_id: r.sec_name for r in fold_into_master(feed(spark, later), path).collect()}
    assert again == merged
