"""Approximate queries against exact answers computed the slow way."""

import bisect

from pyspark.sql import functions as F

from conftest import data_dir
from masterbridge.plans.feed_jobs import approx_column_profile
from masterbridge.plans.history import check_duration_percentiles, load_history
from masterbridge.sources import read_source


def test_distinct_estimates_within_five_percent(spark):
    sf = f"{data_dir()}/sf0.1"
    raw = read_source(spark, "securities", sf)
    exact = {c: raw.select(c).where(F.col(c).isNotNull()).distinct().count() for c in raw.columns}
    prof = {r.column_name: r for r in approx_column_profile(spark, sf).collect()}
    assert set(prof) == set(raw.columns)
    for c, n in exact.items():
        assert abs(prof[c].distinct_estimate - n) <= 0.05 * n, (c, prof[c].distinct_estimate, n)
        assert prof[c].rows == raw.count()
    assert prof["sec_desc"].nulls == raw.where(F.col("sec_desc").isNull()).count()


def test_percentiles_within_one_percent_rank(spark):
    sf = f"{data_dir()}/sf0.1"
    values = {}
    for r in load_history(spark, sf).select("runner", "check_name", "execution_time").collect():
        values.setdefault((r.runner, r.check_name), []).append(r.execution_time)
    for r in check_duration_percentiles(spark, sf).collect():
        vals = sorted(values[(r.runner, r.check_name)])
        n = len(vals)
        assert r.runs == n and r.max_seconds == vals[-1]
        for q, got in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            lo, hi = bisect.bisect_left(vals, got), bisect.bisect_right(vals, got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.check_name, q, got)
