"""Tiered class and strategy mapping on crosswalks and securities made up for the tests."""

from datetime import datetime, timezone

from masterbridge.plans.mapping import (
    default_strategy_per_class,
    map_asset_class,
    map_strategy,
    winning_class_rows,
)

RUN_TS = datetime(2026, 3, 1, tzinfo=timezone.utc)
CLASS_COLS = "asset_class_code string, asset_class_name string, top_level_code string, top_level_name string, hierarchy_path string"
CW_COLS = ("source_asset_class_code string, source_asset_class_desc string, target_asset_class string, "
           "target_asset_class_code string, mapping_priority int")
SX_COLS = ("source_strategy_code string, source_strategy_desc string, target_asset_class_code string, "
           "target_strategy_code string, target_strategy_desc string, mapping_priority int")


def classes(spark):
    return spark.createDataFrame([
        ("EQ", "Equity", "EQ", "Equity", "Equity"),
        ("EQ_LRG", "Large", "EQ", "Equity", "Equity > Large"),
        ("EQ_SML", "Small", "EQ", "Equity", "Equity > Small"),
        ("FX", "Fixed", "FX", "Fixed", "Fixed"),
        ("FX_GOV", "Gov", "FX", "Fixed", "Fixed > Gov"),
        ("ALT", "Alt", "ALT", "Alt", "Alt"),
        ("ALT_HF", "HF", "ALT", "Alt", "Alt > HF"),
    ], CLASS_COLS)


def class_crosswalk(spark):
    return spark.createDataFrame([
        ("EQ", "d", "Equity Domestic", "EQD", 5),
        ("EQ_LRG", "d", "Large Cap", "EQLG", None),
        ("EQ_LRG", "d", "Large Cap B", "EQLB", 2),
        ("FX_GOV", "d", None, None, 1),
        ("eq_sml", "d", "lower case key", "EQSM", 1),
        ("ALT_HF ", "d", "padded key", "AHFN", 1),
    ], CW_COLS)


def test_three_tiers_and_ties(spark):
    got = {r.source_asset_class_code: (r.mapping_method, r.target_asset_class_code, r.mapping_priority)
           for r in map_asset_class(classes(spark), class_crosswalk(spark), RUN_TS).collect()}
    assert got == {
        "EQ": ("DIRECT", "EQD", 5),
        "EQ_LRG": ("DIRECT", "EQLB", 2),        # NULL priority sorts last
        "EQ_SML": ("PARENT_ROLLUP", "EQD", 5),  # lower-case key never matches
        "FX": ("FALLBACK", "OTHR", 99),
        "FX_GOV": ("DIRECT", None, 1),          # matched key with NULL targets stays DIRECT
        "ALT": ("FALLBACK", "OTHR", 99),
        "ALT_HF": ("FALLBACK", "OTHR", 99),     # padded key never matches; the root has no key
    }


def test_winning_rows_count_duplicates(spark):
    got = {r.source_asset_class_code: (r.target_asset_class_code, r.duplicates)
           for r in winning_class_rows(class_crosswalk(spark)).collect()}
    assert got["EQ_LRG"] == ("EQLB", 2) and got["eq_sml"] == ("EQSM", 1)


def strategies(spark):
    return spark.createDataFrame([
        ("S_GROW", "d", "EQLB", "EQLB-GRW", "Growth", 1),
        ("S_GROW", "d", "EQLB", "EQLB-GRX", "Growth legacy", 3),
        ("S_VAL", "d", "EQLB", "EQLB-VAL", "Value", 1),
        ("S_CORE", "d", "EQD", "EQD-COR", "Core", 1),
        ("S_OTH", "d", "OTHR", "OTHR_DEF", "Other - Unclassified", 99),
    ], SX_COLS)


def test_strategy_map_rows(spark):
    cmap = map_asset_class(classes(spark), class_crosswalk(spark), RUN_TS)
    sec = spark.createDataFrame([
        ("S1", "EQ_LRG", "S_GROW"),   # direct, best of two rows
        ("S2", "EQ_LRG", None),       # class default
        ("S3", "FX_GOV", "NOPE"),     # class without target code: fallback, class kept (NULL)
        ("S4", "UNKNOWN", None),      # no class: fallback to OTHR
        ("S5", "UNKNOWN", "S_CORE"),  # known strategy, unknown class: no row
        ("S6", "FX", None),           # class from the fallback tier: OTHR default
        ("S7", "EQ", "S_VAL"),        # strategy of another class: still direct
        (None, "EQ", None),           # NULL id is one id
    ], "security_id string, asset_class_code string, sub_asset_class_code string")
    got = {r.security_id: (r.strategy_mapping_method, r.target_asset_class_code, r.target_strategy_code, r.mapping_priority)
           for r in map_strategy(sec, cmap, strategies(spark), RUN_TS).collect()}
    assert got == {
        "S1": ("DIRECT", "EQLB", "EQLB-GRW", 1),
        "S2": ("ASSET_CLASS_DEFAULT", "EQLB", "EQLB-GRW", 99),
        "S3": ("FALLBACK", "OTHR", "OTHR_DEF", 99),
        "S4": ("FALLBACK", "OTHR", "OTHR_DEF", 99),
        "S6": ("ASSET_CLASS_DEFAULT", "OTHR", "OTHR_DEF", 99),
        "S7": ("DIRECT", "EQD", "EQLB-VAL", 1),
        None: ("ASSET_CLASS_DEFAULT", "EQD", "EQD-COR", 99),
    }


def test_default_strategy_prefers_priority_then_code(spark):
    got = {r.target_asset_class_code: r.target_strategy_code
           for r in default_strategy_per_class(strategies(spark)).collect()}
    assert got == {"EQLB": "EQLB-GRW", "EQD": "EQD-COR", "OTHR": "OTHR_DEF"}


def staged_rows(spark, rows):
    """Staged securities with only id, class and strategy codes filled."""
    from masterbridge.plans.staging import stage_securities
    from masterbridge.sources.schemas import RAW_SCHEMAS

    names = RAW_SCHEMAS["securities"].fieldNames()
    raw = [tuple({"sec_id": i, "asset_cls_code": c, "sub_asset_cls_code": s}.get(n) for n in names) for i, c, s in rows]
    return stage_securities(spark.createDataFrame(raw, RAW_SCHEMAS["securities"]))


def test_fill_unmapped_resolves_unknown_classes(spark):
    from masterbridge.plans.mart import build_mart

    cmap = map_asset_class(classes(spark), class_crosswalk(spark), RUN_TS)
    sec = staged_rows(spark, [("S4", "UNKNOWN", None), ("S5", "UNKNOWN", "S_CORE")])
    plain = {r.security_id: r.strategy_mapping_method for r in map_strategy(sec, cmap, strategies(spark), RUN_TS).collect()}
    smap = map_strategy(sec, cmap, strategies(spark), RUN_TS, fill_unmapped=True)
    filled = {r.security_id: (r.strategy_mapping_method, r.target_asset_class_code, r.target_strategy_code)
              for r in smap.collect()}
    assert plain == {"S4": "FALLBACK"}
    assert filled == {"S4": ("ASSET_CLASS_DEFAULT", "OTHR", "OTHR_DEF"), "S5": ("DIRECT", "OTHR", "EQD-COR")}
    mart = {r.SECURITY_ID: (r.ASSET_CLASS_CODE, r._L1_MAPPING_METHOD, r.STRATEGY_CODE)
            for r in build_mart(sec, cmap, smap, RUN_TS, fill_unmapped=True).collect()}
    assert mart == {"S4": ("OTHR", "FALLBACK", "OTHR_DEF"), "S5": ("OTHR", "FALLBACK", "EQD-COR")}
