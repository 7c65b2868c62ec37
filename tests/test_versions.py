"""History and conflicts of versions, against plain loops. All rows are made up for the test."""

import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from masterbridge.operators.periods import periods
from masterbridge.plans.versions import STATE_COLUMNS, security_history, version_conflicts
from masterbridge.sources.schemas import RAW_SCHEMAS

NAMES = RAW_SCHEMAS["securities"].fieldNames()


def feed(spark, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in NAMES) for r in rows], RAW_SCHEMAS["securities"])


def day(n, hour=7):
    return f"2026-01-{n:02d} {hour}:00:00"


def test_history_by_hand(spark):
    rows = [
        {"sec_id": "S1", "sec_name": "a", "modify_ts": day(1), "_loaded_at": day(1)},
        {"sec_id": "S1", "sec_name": "a", "modify_ts": "2026-01-03 07:00:00", "_loaded_at": day(3)},  # nothing new
        {"sec_id": "S1", "sec_name": "b", "modify_ts": day(5), "_loaded_at": day(5)},
        {"sec_id": "S1", "sec_name": "B", "modify_ts": day(5), "_loaded_at": day(6)},  # corrects the one before
        {"sec_id": "S1", "sec_name": "late", "modify_ts": day(2), "_loaded_at": day(9)},  # takes its place in between
        {"sec_id": "S1", "sec_name": "late", "modify_ts": day(2), "_loaded_at": None},
        {"sec_id": "S2", "sec_name": None, "modify_ts": day(1)}, {"sec_id": "S2", "sec_name": "", "modify_ts": day(2)},
        {"sec_id": None, "modify_ts": day(1)}, {"sec_id": "S3", "modify_ts": None},
    ]
    got = {(r.sec_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.sec_name) for r in security_history(feed(spark, rows + rows)).collect()}
    assert got == {("S1", 1, 2, False, "a"), ("S1", 2, 3, False, "late"), ("S1", 3, 5, False, "a"), ("S1", 5, None, True, "B"),
                   ("S2", 1, 2, False, None), ("S2", 2, None, True, "")}
    assert security_history(feed(spark, rows)).columns == ["sec_id", "valid_from", "valid_to", "is_current", *STATE_COLUMNS]


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_periods_across_partitions(spark, partitions):
    """One key has most rows, often with the same state, so its periods reach over several partitions."""
    rng = random.Random(partitions)
    rows, state = [], None
    for i in range(3000):
        state = rng.choice([None, "", "x", "y"]) if rng.random() < 0.02 else state
        rows.append(("hot" if i > 40 else f"k{i % 9}", i, state, "same"))
    want, by_key = set(), defaultdict(list)
    for key, at, a, b in rows:
        if not by_key[key] or by_key[key][-1][1:] != (a, b):
            by_key[key].append((at, a, b))
    for key, starts in by_key.items():
        for i, (at, a, b) in enumerate(starts):
            after = starts[i + 1][0] if i + 1 < len(starts) else None
            want.add((key, at, after, after is None, a, b))
    rng.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = periods(spark.createDataFrame(rows, "key string, at long, a string, b string"), ["key"], "at", partitions).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_no_rows_no_periods(spark):
    assert security_history(feed(spark, [])).count() == 0


def test_conflicts_by_hand(spark):
    rows = [
        {"sec_id": "S1", "sec_name": "a", "price_amt": "1", "modify_ts": day(2), "_loaded_at": day(2)},
        {"sec_id": "S1", "sec_name": "b", "price_amt": None, "modify_ts": "2026-01-02 07:00:00", "_loaded_at": day(2)},
        {"sec_id": "S1", "sec_name": "a", "price_amt": "1", "modify_ts": day(2), "_loaded_at": day(2)},
        {"sec_id": "S1", "sec_name": "old", "modify_ts": day(2), "_loaded_at": day(1)},
        {"sec_id": "S2", "sec_name": "a", "modify_ts": day(1)}, {"sec_id": "S2", "sec_name": "b", "modify_ts": day(1)},  # settled by a newer one
        {"sec_id": "S2", "sec_name": "c", "modify_ts": day(3)},
        {"sec_id": "S3", "sec_desc": None}, {"sec_id": "S3", "sec_desc": ""}, {"sec_id": None, "sec_name": "x"}, {"sec_id": None},
    ]
    got = {tuple(map(str, r)) for r in version_conflicts(feed(spark, rows)).collect()}
    seven = str(datetime(2026, 1, 2, 7))
    assert got == {("S1", seven, seven, "2", "['price_amt', 'sec_name']"), ("S3", "None", "None", "2", "['sec_desc']")}
    assert version_conflicts(feed(spark, rows)).where(F.col("versions") < 2).count() == 0


def test_only_rows_of_conflicting_ids_are_compared(spark):
    """A value that moves from one column to another, NULL in both cases, is a difference too."""
    rows = [{"sec_id": "S1", "cusip_num": "1"}, {"sec_id": "S1", "isin_code": "1"}, {"sec_id": "S2"}, {"sec_id": "S2"}]
    found = version_conflicts(feed(spark, rows))
    assert [(r.sec_id, r.differing_columns) for r in found.collect()] == [("S1", ["cusip_num", "isin_code"])]
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
