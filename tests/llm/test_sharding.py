"""Dealing documents to shards. All texts are made up for the test."""

import itertools
import random
import zlib
from collections import defaultdict

import pytest

from masterbridge.llm import sharding


def sums(sizes, shards, places):
    out = [0] * shards
    for size, shard in zip(sizes, places, strict=True):
        out[shard] += size
    return sorted(out)


def test_differencing_steps():
    # 8 and 7 are set against each other, then 6 and 5, 4 against the rest: {8, 6} and {7, 5, 4} differ by 2.
    assert sums([8, 7, 6, 5, 4], 2, sharding.differencing([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sharding.differencing([], 3) == []
    assert sums([9], 3, sharding.differencing([9], 3)) == [0, 0, 9]


def test_differencing_is_close_to_the_best():
    rng = random.Random(1)
    for _ in range(20):
        sizes = [rng.randint(1, 100) for _ in range(9)]
        best = min(max(sums(sizes, 3, p)) for p in itertools.product(range(3), repeat=9))
        assert max(sums(sizes, 3, sharding.differencing(sizes, 3))) <= 1.1 * best
    many = [rng.randint(1, 10**6) for _ in range(20_000)]
    even = sums(many, 16, sharding.differencing(many, 16))
    assert even[-1] - even[0] < 100


@pytest.mark.parametrize(("bundles", "cell"), [(1024, 200_000), (8, 50)])
def test_shards_of_documents(spark, monkeypatch, bundles, cell):
    monkeypatch.setattr(sharding, "CELL_ROWS", cell)
    rng = random.Random(2)
    texts = [None, "", "é😀"] + ["same text " * 20] * 300 + ["x" * rng.randint(1, 900) + str(i) for i in range(900)]
    table = spark.createDataFrame([(i, t, 0, "s") for i, t in enumerate(texts)], "doc_id long, text string, slot int, size string")
    rows = {r.doc_id: r for r in sharding.deal_to_shards(table, 4, bundles).collect()}
    assert rows.keys() == set(range(len(texts)))
    slots, total, groups = defaultdict(list), defaultdict(int), defaultdict(set)
    for i, t in enumerate(texts):
        data = (t or "").encode()
        assert (rows[i].size, rows[i].text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[rows[i].shard].append(rows[i].slot)
        total[rows[i].shard] += rows[i].size
        groups[t or ""].add(rows[i].shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(g) == 1 for g in groups.values())
    assert len(total) == 4 and max(total.values()) - min(total.values()) <= (5 if bundles > 8 else 0.02 * sum(total.values()))


def test_group_larger_than_a_shard_stands_alone(spark):
    texts = ["big " * 1000] * 50 + ["y" * 100 + str(i) for i in range(300)]
    rows = sharding.deal_to_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    assert len({r.shard for r in rows if r.doc_id < 50}) == 1
    assert {r.shard for r in rows if r.doc_id < 50}.isdisjoint({r.shard for r in rows if r.doc_id >= 50})


def test_no_documents(spark):
    assert sharding.deal_to_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
