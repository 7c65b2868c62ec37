"""Crosswalk edit impact against a brute-force comparison of two builds."""

from pyspark.sql import functions as F

from conftest import data_dir
from masterbridge.plans.build_jobs import crosswalk_edit_impact
from masterbridge.plans.layers import build_layers
from masterbridge.plans.mart import DEFAULT_RUN_TS, remap

COLS = ["ASSET_CLASS_CODE", "ASSET_CLASS", "STRATEGY_CODE", "STRATEGY_DESCRIPTION", "_L1_MAPPING_METHOD",
        "_L2_MAPPING_METHOD"]


def keyed(mart):
    return {(r.SECURITY_ID, r._SOURCE_ASSET_CLASS_CODE): tuple(r[c] for c in COLS) for r in mart.collect()}


def test_edit_impact_matches_brute_force(spark, scratch_dir):
    sf = f"{data_dir()}/sf0.001"
    lay = build_layers(spark, sf)
    edited = lay.class_crosswalk.withColumn(
        "target_asset_class_code",
        F.when(F.col("source_asset_class_code") == "EQTY_NA_LRG", F.lit("EQD")).otherwise(F.col("target_asset_class_code")))
    new = remap(lay.staged_securities, lay.staged_classes, edited, lay.strategy_crosswalk, scratch_dir, DEFAULT_RUN_TS)
    before, after = keyed(lay.mart), keyed(new["mart"])
    expected = {k for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    got = {(r.security_id, r.source_asset_class_code)
           for r in crosswalk_edit_impact(spark, sf, class_crosswalk=edited).collect()}
    assert got == expected and expected
