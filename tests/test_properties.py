"""Property checks: column expressions against plain-Python references on
generated strings, and pipeline invariants on the real tables."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from masterbridge.functions import like_any, normalize_code, strip_spaces
from masterbridge.functions.text import SPACE_SEPARATORS

SPACES = "".join(chr(c) for c in SPACE_SEPARATORS)
ALPHABET = st.sampled_from(["a", "Z", "_", "%", "é", "ß", "x", "Q", " ", "\t", "\n", "\u00a0", "\u2003", "\u3000"])
TEXT = st.text(alphabet=ALPHABET, max_size=8)


def py_like(value: str, pattern: str) -> bool:
    """SQL LIKE '%pattern%' with '_' as any one character (no escapes)."""
    body = "".join("." if ch == "_" else ".*" if ch == "%" else re.escape(ch) for ch in pattern)
    return re.search(body, value, re.S) is not None


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_strip_and_normalize_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(strip_spaces("v").alias("s"), normalize_code("v").alias("c")).collect()
    for v, r in zip(values, got):
        assert r.s == v.strip(SPACES)
        assert r.c == v.strip(SPACES).upper()


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40), st.lists(st.text(alphabet=st.sampled_from(list("aZ_x")), min_size=1, max_size=3), min_size=1, max_size=3))
def test_like_any_matches_python(spark, values, patterns):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(like_any("v", patterns)).collect()]
    assert got == [any(py_like(v, p) for p in patterns) for v in values]


def test_pipeline_invariants(spark, scratch_dir):
    from masterbridge.plans.layers import build_layers
    from masterbridge.plans.mart import DEFAULT_RUN_TS, remap

    lay = build_layers(spark, f"{data_dir()}/sf0.01")
    assert lay.mart.count() == lay.securities.count()
    assert lay.class_map.groupBy("source_asset_class_code").count().where("count > 1").count() == 0
    assert lay.strategy_map.groupBy("security_id").count().where("count > 1").count() == 0
    shuffled = lay.staged_securities.repartition(5, F.rand(seed=3))
    again = remap(shuffled, lay.staged_classes.repartition(3), lay.class_crosswalk, lay.strategy_crosswalk,
                  scratch_dir, DEFAULT_RUN_TS)
    assert Counter(tuple(r) for r in again["mart"].collect()) == Counter(tuple(r) for r in lay.mart.collect())
