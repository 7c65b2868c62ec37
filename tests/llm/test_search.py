"""Ranked search against scoring every document. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from masterbridge.llm import search as s

TERM = re.compile(s.TERM_PATTERN)


def terms(text):
    return TERM.findall((text or "").translate(str.maketrans(s.UPPER, s.UPPER.lower())))


def brute_force(docs, queries, k):
    counted = {i: Counter(terms(t)) for i, t in docs if i is not None}
    sizes = {i: sum(c.values()) for i, c in counted.items()}
    n, total = sum(map(bool, sizes.values())), sum(sizes.values())
    df = Counter(t for c in counted.values() for t in c)
    asked = {}
    for item, text in queries:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        scores = {}
        for i, c in counted.items():
            ease = 10 + 90 * sizes[i] * n // max(total, 1)
            scores[i] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * ease)) for t in wanted if c[t])
        best = sorted((-v, i) for i, v in scores.items() if v > 0)[:k]
        out += [(item, rank, i, -v) for rank, (v, i) in enumerate(best, 1)]
    return sorted(out)


def corpus():
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeé中Z9") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(300)]

    def text(n):
        return "".join(w + rng.choice([" ", ", ", "\n", "\x7f", "_"]) for w in rng.choices(words, weights, k=n))

    docs = [(i * 7 - 500, text(rng.choice([1, 5, 40, 300]))) for i in range(900)]
    docs += [(9000 + i, docs[5][1]) for i in range(30)]  # ties
    docs += [(9100, None), (9101, ""), (9102, " .,\n"), (None, "abc"), (9103, f"{words[0]} " * 70_000), (9104, "ÀÉ ß İ 😀 ")]
    queries = [(i, text(rng.randint(1, 30))) for i in range(25)] + [(3, words[200]), (40, None), (41, ""), (42, "unheard0f"), (None, words[0]), (43, docs[5][1]), (44, "àé İ ß")]
    return docs, queries


@pytest.mark.parametrize(("shard_docs", "queries_at_a_time"), [(1 << 16, 250), (150, 4)])
def test_best_documents_are_those_of_a_full_scan(spark, monkeypatch, shard_docs, queries_at_a_time):
    docs, queries = corpus()
    monkeypatch.setattr(s, "QUERIES", queries_at_a_time)
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, term int, shard string").repartition(2)
    monkeypatch.setattr(s, "SHARD_DOCS", shard_docs)
    found = s.search(s.index_documents(table), spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, score int"), 7)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, queries, 7)


def test_blocks_that_cannot_help_are_not_decoded(monkeypatch):
    """One rare term decides; of the common one only the block of that document is read."""
    import numpy as np

    size = 10_000
    ease = np.full(size, 100)
    common = s.Postings(1, np.array([(i, 1, 100) for i in range(0, size, s.BLOCK)], s.BLOCK_HEAD).tobytes(),
                        bytes([0 if i % s.BLOCK == 0 else 1 for i in range(size)]), bytes([1] * size), size, ease, lambda x: x)
    rare = s.Postings(5000, np.array([(777, 1, 100)], s.BLOCK_HEAD).tobytes(), bytes([0]), bytes([1]), 1, ease, lambda x: x)
    read = []
    monkeypatch.setattr(s.Postings, "decoded", lambda self, which, f=s.Postings.decoded: read.append((self.weight, list(which))) or f(self, which))
    ids, scores = s.best_documents([common, rare], np.arange(size), 1)
    assert (list(ids), list(scores)) == ([777], [5001 * (10**9 // 1800)])
    assert read == [(5000, [0]), (1, [777 // s.BLOCK])]


def test_no_documents_or_no_queries(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "abc")], "item_id long, text string")
    assert s.search(s.index_documents(docs.limit(0)), queries).count() == 0
    assert s.search(s.index_documents(docs), queries.limit(0)).count() == 0
    assert s.search(s.index_documents(docs.selectExpr("doc_id", "cast(null as string) text")), queries).count() == 0
