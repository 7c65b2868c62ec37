"""The guaranteed mart, rows sent again and reconciliation. Rows are made up for the test unless they come from the given tables."""

from datetime import datetime, timezone
from functools import reduce

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from masterbridge.plans.guaranteed import (
    COMPARED,
    apply_resent_feed,
    guaranteed_mart,
    publish_guaranteed_mart,
    reconcile,
    resent_changes,
    valid_rows,
)
from masterbridge.plans.layers import build_layers
from masterbridge.plans.mapping import map_strategy
from masterbridge.plans.mart import DEFAULT_RUN_TS, build_mart
from masterbridge.plans.master import current_master
from masterbridge.plans.staging import stage_securities
from masterbridge.sources import published_folder, read_published, read_source
from masterbridge.sources.schemas import ACCEPTED_CLASS_CODES, RAW_SCHEMAS

NAMES = RAW_SCHEMAS["securities"].fieldNames()
CLASS_MAP = "source_asset_class_code string, target_asset_class string, target_asset_class_code string, mapping_method string"
STRATEGIES = "source_strategy_code string, source_strategy_desc string, target_asset_class_code string, target_strategy_code string, target_strategy_desc string, mapping_priority int"


def feed(spark, rows):
    return spark.createDataFrame([tuple(({"_loaded_at": "2026-01-09 7:00:00"} | r).get(n) for n in NAMES) for r in rows], RAW_SCHEMAS["securities"])


def day(n):
    return f"2026-01-{n:02d} 7:00:00"


@pytest.fixture()
def maps(spark):
    classes = spark.createDataFrame([("EQ", "Equities", "EQD", "DIRECT"), ("ODD", "Odd", "NOPE", "DIRECT"), ("GAP", None, None, "DIRECT")], CLASS_MAP)
    strategies = spark.createDataFrame([("S", None, "EQD", "LATE", "second", 2), ("S", None, "EQD", "SOON", "first", 1), (None, None, "OTHR", "OTHR_DEF", "other", 99)], STRATEGIES)
    return classes, strategies


def test_classes_are_mended_before_strategies_are_chosen(spark, maps):
    rows = [{"sec_id": c or "none", "asset_cls_code": c, "sub_asset_cls_code": s} for c, s in
            [("EQ", "S"), ("ODD", "S"), ("GAP", None), (None, "unknown"), ("NEW", None)]] + [{"sec_id": "EQ2", "asset_cls_code": "EQ"}]
    mart = guaranteed_mart(feed(spark, rows), *maps, DEFAULT_RUN_TS)
    got = {r.SECURITY_ID: (r.ASSET_CLASS_CODE, r._L1_MAPPING_METHOD, r.STRATEGY_CODE, r._L2_MAPPING_METHOD) for r in mart.collect()}
    other = ("OTHR", "FALLBACK", "OTHR_DEF", "ASSET_CLASS_DEFAULT")
    assert got == {"EQ": ("EQD", "DIRECT", "SOON", "DIRECT"), "ODD": ("OTHR", "FALLBACK", "SOON", "DIRECT"), "GAP": other, "none": other, "NEW": other,
                   "EQ2": ("EQD", "DIRECT", "SOON", "ASSET_CLASS_DEFAULT")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_guarantees_hold_on_the_given_feed(spark, folder):
    """One row per valid id, equal to the mart that goes through a strategy map of all ids."""
    sf = f"{data_dir()}/{folder}"
    mart = publish_guaranteed_mart(spark, sf, DEFAULT_RUN_TS)
    valid, layers = valid_rows(read_source(spark, "securities", sf)), build_layers(spark, sf)
    ids = valid.select("sec_id").distinct().count()
    facts = mart.agg(F.count("*"), F.count_distinct("SECURITY_ID"), F.count_if(F.col("ASSET_CLASS_CODE").isin(ACCEPTED_CLASS_CODES)), F.count("_L2_MAPPING_METHOD")).first()
    assert set(facts) == {ids}
    accepted = layers.class_map.where(F.col("target_asset_class_code").isin(ACCEPTED_CLASS_CODES))
    staged = stage_securities(current_master(valid))
    slow = build_mart(staged, accepted, map_strategy(staged, accepted, layers.strategy_crosswalk, DEFAULT_RUN_TS, True), DEFAULT_RUN_TS, True)
    assert mart.exceptAll(slow).count() == slow.exceptAll(mart).count() == 0
    invalid = read_published(spark, f"{published_folder(spark, sf)}/invalid_securities")
    assert invalid.count() + valid.count() == read_source(spark, "securities", sf).count()


def test_only_changed_securities_are_delivered(spark, maps):
    old = feed(spark, [
        {"sec_id": "A", "sec_name": "a", "price_amt": "1.5", "modify_ts": day(1)}, {"sec_id": "B", "sec_name": "b", "modify_ts": day(5)},
        {"sec_id": "C", "sec_name": "c", "modify_ts": day(1)}, {"sec_id": "D", "sec_name": "d", "modify_ts": day(1)}, {"sec_id": "E", "price_amt": "no number"}])
    new = feed(spark, [
        {"sec_id": "A", "sec_name": "z", "price_amt": "2", "modify_ts": "2026-01-01 07:00:00"},  # same time: the one sent again counts
        {"sec_id": "B", "sec_name": "older", "modify_ts": day(2)}, {"sec_id": "C", "sec_name": "c", "modify_ts": day(1)},
        {"sec_id": "D", "sec_name": "x", "maturity_dt": "never", "modify_ts": day(9)}, {"sec_id": "E", "sec_name": "e"}, {"sec_id": None}])
    got = {r.SECURITY_ID: (r.change, r.changed_columns, r.SECURITY_NAME) for r in resent_changes(old, new, *maps, DEFAULT_RUN_TS).collect()}
    assert got == {"A": ("update", ["PRICE", "SECURITY_DESCRIPTION", "SECURITY_NAME"], "z"), "E": ("insert", None, "e")}


def test_updated_mart_equals_a_full_build(spark):
    """Applied twice, to the given tables."""
    sf = f"{data_dir()}/sf0.001"
    layers, now = build_layers(spark, sf), datetime(2027, 2, 1, tzinfo=timezone.utc)
    first, second = apply_resent_feed(spark, sf, now), apply_resent_feed(spark, sf, now)
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0 and first.count() > 0
    both = reduce(lambda a, b: a.unionByName(b), [valid_rows(read_source(spark, t, sf)).withColumn("_resent", F.lit(i)) for i, t in enumerate(["securities", "securities_resent"])])
    full = guaranteed_mart(current_master(both, F.col("_resent")), layers.class_map, layers.strategy_crosswalk, now).drop("_TRANSFORMATION_TS")
    stored = read_published(spark, f"{published_folder(spark, sf)}/guaranteed_mart").drop("_TRANSFORMATION_TS")
    assert full.exceptAll(stored).count() == stored.exceptAll(full).count() == 0


def test_published_rows_count_once_per_column(spark, maps):
    expected = guaranteed_mart(feed(spark, [{"sec_id": i, "cusip_num": c, "price_amt": "1.50"} for i, c in [("A", "X"), ("B", None), ("C", "X"), ("T", "X")]]), *maps, DEFAULT_RUN_TS)
    published = expected.withColumn("CUSIP", F.expr("case SECURITY_ID when 'A' then 'X' when 'B' then 'Y' when 'C' then null else 'Z' end"))
    strange = published.limit(1).withColumn("SECURITY_ID", F.lit(None).cast("string"))
    twice = published.where("SECURITY_ID = 'A'").withColumn("CUSIP", F.lit("x"))
    rows = reconcile(published.union(strange).union(twice), expected, spark.createDataFrame([("T",)], "sec_id string")).collect()
    got = {r.column_name: tuple(r)[1:] for r in rows}
    assert list(got) == COMPARED and len(got) == 23
    assert got["CUSIP"] == (1, 1, 1, 1, 1, 1) and got["PRICE"] == (4, 0, 0, 0, 1, 1)
