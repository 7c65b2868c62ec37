"""Consecutive status changes, spread over partitions, against a brute force."""

import random

from masterbridge.operators.sequences import consecutive_changes


def brute(rows):
    groups = {}
    for g, t, v in sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1])):
        groups.setdefault(g, []).append((t, v))
    out = {}
    for g, items in groups.items():
        vals = [v for _, v in items]
        changes = sum(1 for a, b in zip(vals, vals[1:]) if not ((a is None and b is None) or a == b))
        out[g] = (len(vals), sum(1 for v in vals if v == "fail"), changes, vals[-1], items[-1][0])
    return out


def test_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(7)
    statuses = ["pass", "fail", "warn", None, "PASS"]
    rows = [("hot", t, rnd.choice(statuses)) for t in range(3000)]
    rows += [(f"g{k}", t, rnd.choice(statuses)) for k in range(40) for t in range(rnd.randint(1, 30))]
    rows += [(None, t, rnd.choice(statuses)) for t in range(500)]
    df = spark.createDataFrame(rows, "g string, t long, v string")
    got = consecutive_changes(df, ["g"], ["t"], "v", flag="fail", partitions=16).collect()
    got = {r.g: (r.rows, r.flagged, r.changes, r["last"]["value"], r["last"]["t"]) for r in got}
    assert got == brute(rows)


def test_single_row_groups(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", 1, "pass")], "g string, t long, v string")
    got = {r.g: (r.rows, r.changes) for r in consecutive_changes(df, ["g"], ["t"], "v", partitions=3).collect()}
    assert got == {"a": (1, 0), "b": (1, 0)}
