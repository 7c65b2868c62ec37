"""Tree flattening and drop diagnosis on class forests made up for the tests."""

import pytest

from masterbridge.operators.hierarchy import HierarchyTooDeep, flatten_hierarchy, tree_anomalies

SCHEMA = "code string, parent string, name string"


def flat(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    out = flatten_hierarchy(df, "code", "parent", "name", **kw)
    return sorted((r.code, r.top_level_code, r.hierarchy_path, r.resolved_depth) for r in out.collect())


def test_roots_paths_and_depths(spark):
    rows = [("R", None, "Root"), ("S", "", "Second"), ("A", "R", "Alpha"), ("B", "A", "Beta"), ("C", "S", "Gamma")]
    assert flat(spark, rows) == [
        ("A", "R", "Root > Alpha", 2), ("B", "R", "Root > Alpha > Beta", 3), ("C", "S", "Second > Gamma", 2),
        ("R", "R", "Root", 1), ("S", "S", "Second", 1)]


def test_orphans_and_cycles_are_dropped(spark):
    rows = [("R", None, "Root"), ("O", "MISSING", "Orphan"), ("OC", "O", "Orphan child"),
            ("X", "Y", "x"), ("Y", "X", "y"), ("Z", "Z", "self")]
    assert [r[0] for r in flat(spark, rows)] == ["R"]


def test_null_name_nulls_the_path_below(spark):
    rows = [("R", None, "Root"), ("A", "R", None), ("B", "A", "Beta")]
    got = {r[0]: r[2] for r in flat(spark, rows)}
    assert got == {"R": "Root", "A": None, "B": None}


def test_code_delivered_twice_doubles_descendants(spark):
    rows = [("R", None, "Root"), ("A", "R", "Alpha"), ("A", "R", "Alpha again"), ("B", "A", "Beta")]
    got = flat(spark, rows)
    assert [r[0] for r in got].count("B") == 2


def test_reachable_cycle_fails_past_the_depth_limit(spark):
    rows = [("R", None, "Root"), ("A", "R", "a"), ("A", "B", "a2"), ("B", "A", "b")]
    with pytest.raises(HierarchyTooDeep):
        flat(spark, rows, max_depth=12)


def brute_force_reasons(rows):
    parents = {}
    for code, parent, _ in rows:
        if code is not None:
            parents.setdefault(code, set()).add(parent)
    out = {}
    for code in parents:
        seen, cur = set(), code
        while True:
            if cur in seen:
                out[code] = ("cycle", None)
                break
            seen.add(cur)
            p = min(x for x in parents[cur] if x is not None) if any(x is not None for x in parents[cur]) else None
            if p is None or p == "":
                out[code] = None
                break
            if p not in parents:
                out[code] = ("orphan", p)
                break
            cur = p
    return {k: v for k, v in out.items() if v is not None}


def test_anomalies_match_a_brute_force_walk(spark):
    rows = [("R", None, "Root"), ("A", "R", "a"), ("O1", "GONE", "o"), ("O2", "O1", "o2"), ("O3", "O2", "o3"),
            ("O4", "O3", "o4"), ("O5", "O4", "o5"), ("L1", "L2", "l"), ("L2", "L1", "l"), ("T", "L1", "t"),
            ("S", "S", "self"), ("D", "S", "d")]
    nodes = spark.createDataFrame(rows, SCHEMA)
    reached = flatten_hierarchy(nodes, "code", "parent", "name").select("code")
    got = {r.code: (r.reason, r.missing_parent) for r in tree_anomalies(nodes, reached, "code", "parent").collect()}
    assert got == brute_force_reasons(rows)


def chain(n):
    return [("N0", None, "n0")] + [(f"N{i}", f"N{i - 1}", f"n{i}") for i in range(1, n)]


def test_depth_limit_is_inclusive(spark):
    got = flat(spark, chain(5), max_depth=5)
    assert max(r[3] for r in got) == 5 and len(got) == 5
    with pytest.raises(HierarchyTooDeep):
        flat(spark, chain(6), max_depth=5)
