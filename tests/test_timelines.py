"""One state per day, by hand and against a loop over all days. All rows are made up for the test."""

import random
from datetime import date, timedelta

from masterbridge.operators.ranking import asc, sort_key
from masterbridge.operators.timelines import one_state_per_day

SCHEMA = "id string, since date, until date, state string, rank int"


def day(n):
    return None if n is None else date(2026, 1, 1) + timedelta(n)


def history(spark, rows):
    df = spark.createDataFrame([(i, day(a), day(b), s, r) for i, a, b, s, r in rows], SCHEMA)
    found = one_state_per_day(df, ["id"], "since", "until", ["state"], sort_key(asc("rank")))
    return sorted((tuple(r) for r in found.collect()), key=lambda r: (r[0], r[1]))


def test_older_state_returns_and_gaps_stay(spark):
    rows = [("a", 0, 9, "old", 1), ("a", 3, 5, "new", 1), ("a", 20, None, "last", 1), ("a", 8, 7, "never", 1),
            ("b", 0, 4, "x", 1), ("b", 5, 6, "x", 2), ("b", 5, 9, None, 3), ("b", None, 9, "no start", 1)]
    assert history(spark, rows + rows) == [
        ("a", day(0), day(2), "old"), ("a", day(3), day(5), "new"), ("a", day(6), day(9), "old"), ("a", day(20), None, "last"),
        ("b", day(0), day(6), "x"), ("b", day(7), day(9), None)]
    assert history(spark, []) == []


def test_equals_a_loop_over_all_days(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), a := rng.randrange(60), rng.choice([None, a + rng.randrange(-2, 30), a + rng.randrange(6)]), rng.choice(["x", "y", None]), n)
            for n in range(60)]
    of_day = {}
    for i in "abc":
        for d in range(120):
            valid = [r for r in rows if r[0] == i and r[1] <= d and (r[2] is None or r[2] >= d)]
            if valid:
                of_day[i, day(d)] = min(valid, key=lambda r: (-r[1], r[4]))[3]
    found = history(spark, rows)
    got = {}
    for i, since, until, state in found:
        for n in range(((until or day(119)) - since).days + 1):
            assert (i, since + timedelta(n)) not in got
            got[i, since + timedelta(n)] = state
    assert got == of_day
    for one, two in zip(found, found[1:]):
        assert one[0] != two[0] or one[3] != two[3] or one[2] + timedelta(1) < two[1]
