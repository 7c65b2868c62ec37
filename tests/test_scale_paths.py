"""The build gives the same rows when no lookup may be broadcast, so every
join shuffles (one class holds a tenth of the feed)."""

from collections import Counter

import pytest

from conftest import data_dir
from masterbridge.operators import joins
from masterbridge.plans.reference_sql import statement
from oracle import assert_same


@pytest.fixture()
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_mart_without_broadcasts(spark, no_broadcast, scratch_dir):
    from masterbridge.plans.mart import build_all

    sf = f"{data_dir()}/sf0.01"
    out = build_all(spark, sf, f"{scratch_dir}/build")
    assert_same(out["mart"], sf, statement("build_security_mart"))
    assert_same(out["strategy_map"], sf, statement("map_strategy"))


def test_mart_reads_the_feed_once(spark, no_broadcast):
    from masterbridge.plans.layers import build_layers
    from masterbridge.plans.mart import DEFAULT_RUN_TS, build_mart
    from masterbridge.plans.staging import stage_securities
    from masterbridge.sources import read_source

    sf = f"{data_dir()}/sf0.001"
    layers = build_layers(spark, sf)
    mart = build_mart(stage_securities(read_source(spark, "securities", sf)), layers.class_map, layers.strategy_map, DEFAULT_RUN_TS)
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert plan.count("securities.parquet") == 1 and plan.count("SortMergeJoin") == 2


def test_long_strategy_map_moves_ids_and_codes_only(spark, monkeypatch):
    """Ids with the strategy usual for their codes need no join by id, so no whole row is shuffled."""
    from masterbridge.plans.layers import build_layers
    from masterbridge.plans.mart import DEFAULT_RUN_TS, build_mart

    sf = f"{data_dir()}/sf0.01"
    layers = build_layers(spark, sf)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", layers.strategy_map.count() - 1)
    mart = build_mart(layers.staged_securities, layers.class_map, layers.strategy_map, DEFAULT_RUN_TS)
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(security_id" not in plan
    assert_same(mart, sf, statement("build_security_mart"))


def test_many_class_codes_do_not_shuffle_whole_rows(spark, no_broadcast, monkeypatch):
    """A feed may have a class code of its own for nearly every security; their target classes stay few."""
    from masterbridge.plans.mapping import map_strategy
    from masterbridge.plans.mart import DEFAULT_RUN_TS, with_maps

    codes = "security_id string, asset_class_code string, sub_asset_class_code string"
    rows = [(f"S{i}", f"C{i}", ["KNOWN", "UNKNOWN", None][i % 3]) for i in range(60)]
    # One id with two strategies, a class without a target, one that isn't mapped, and a missing id.
    rows += [("S1", "C0", "KNOWN"), ("S60", "NO_TARGET", "KNOWN"), ("S61", "ABSENT", "KNOWN"), ("S62", "ABSENT", None), (None, "C3", "KNOWN")]
    feed = spark.createDataFrame(rows, codes)
    classes = spark.createDataFrame([(f"C{i}", f"T{i % 2}", f"Class {i % 2}", "DIRECT") for i in range(60)] + [("NO_TARGET", None, None, "DIRECT")],
                                    "source_asset_class_code string, target_asset_class_code string, target_asset_class string, mapping_method string")
    crosswalk = spark.createDataFrame([("KNOWN", "K", "Known", "T0", 1), (None, "D", "Default", "T1", 2)],
                                      "source_strategy_code string, target_strategy_code string, target_strategy_desc string, target_asset_class_code string, mapping_priority int")
    strategies = map_strategy(feed, classes, crosswalk, DEFAULT_RUN_TS)
    for fill in (False, True):
        expected = with_maps(feed, classes, strategies, fill)
        with monkeypatch.context() as bound:
            bound.setattr(joins, "MAX_BROADCAST_ROWS", 20)
            mapped = with_maps(feed, classes, strategies, fill, class_map_rows=20)
            plan = mapped._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" not in plan and "hashpartitioning(security_id" not in plan
            assert Counter(mapped.select(*expected.columns).collect()) == Counter(expected.collect())
