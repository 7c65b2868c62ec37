"""Ids of one instrument. All rows are made up for the test."""

import random

from masterbridge.operators import joins
from masterbridge.operators.links import linked_groups
from masterbridge.plans.instruments import shared_identifiers


def groups_of(links):
    """The smallest member of each id's group, by walking the links."""
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start] if start not in out else []
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = start
                todo += near[x]
    return out


def test_groups_of_chains_stars_and_random_links(spark, monkeypatch):
    rng = random.Random(3)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    mixed = [f"m{x:02}" for x in rng.sample(range(50), 50)]
    links = [*chain, *zip(mixed, mixed[1:], strict=False), *[(f"s{i}", "sz") for i in range(300)],
             *[(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(250)], ("alone", "alone")]
    table = spark.createDataFrame(links, "a string, b string")
    assert {r.id: r.group for r in linked_groups(table).collect()} == groups_of(links)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert {r.id: r.group for r in linked_groups(table).collect()} == groups_of(links)
    assert linked_groups(table.limit(0)).count() == 0


def test_ids_that_share_identifiers(spark):
    rows = [
        ("S1", "123456789", None, None), ("S2", "123456789", "US1234567890", None), ("S2", None, None, "B0YBKJ7"), ("s3 ", None, "US1234567890", "x"),
        ("S4", None, None, "B0YBKJ7"), ("S4", None, None, "B0YBKJ7"), ("S5", "12345678", None, None), ("S6", "12345678", None, None),  # too short
        ("S7", "1.234E+07", None, None), ("S8", "1.234E+07", None, None), ("S9", "ABCDEFGHI", None, None), ("T1", None, "ABCDEFGHI", None), (None, "ABCDEFGHI", None, None)]
    staged = spark.createDataFrame(rows, "security_id string, cusip string, isin string, sedol string")
    assert {tuple(r) for r in shared_identifiers(staged).collect()} == {(i, "S1", 4) for i in ("S1", "S2", "S4", "s3 ")}
