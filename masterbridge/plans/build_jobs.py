"""Jobs over the build: staging, maps, mart, refresh and mapping diagnostics.

Each job takes the session and the folder of raw tables, and returns its
result as a DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.functions import SECURITY_TYPE_GROUPS, recognised_codes
from masterbridge.operators.hierarchy import tree_anomalies
from masterbridge.operators.joins import anti_join, lookup_join
from masterbridge.operators.ranking import asc, best_per_key, sort_key
from masterbridge.plans import mapping as mp
from masterbridge.plans.layers import build_layers, sources_state, stage_as_view, staged_view
from masterbridge.plans.mart import DEFAULT_RUN_TS, remap, with_maps
from masterbridge.plans.staging import clean_asset_classes
from masterbridge.sources import (
    load_class_crosswalk as _load_class_crosswalk,
    load_strategy_crosswalk as _load_strategy_crosswalk,
    publish_table,
    published_folder,
    read_source,
    workspace,
)
from masterbridge.plans import staging


def stage_securities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged feed, exposed as the view `stg_securities`."""
    return stage_as_view(spark, source_dir, "securities")


def stage_asset_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flattened class tree, exposed as the view `stg_asset_classes`."""
    return stage_as_view(spark, source_dir, "asset_classes")


def load_class_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class crosswalk seed with declared types."""
    return _load_class_crosswalk(spark, source_dir)


def load_strategy_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strategy crosswalk seed with declared types."""
    return _load_strategy_crosswalk(spark, source_dir)


def winning_class_crosswalk_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The single row each class-crosswalk key maps by."""
    return mp.winning_class_rows(_load_class_crosswalk(spark, source_dir))


def default_strategy_per_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default strategy of each target class."""
    return mp.default_strategy_per_class(_load_strategy_crosswalk(spark, source_dir))


def map_asset_class(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The level-1 class map, written as a table (replacing the previous one)."""
    return build_layers(spark, source_dir, run_ts, reuse=False).class_map


def map_strategy(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The level-2 strategy map, written as a table (replacing the previous one)."""
    return build_layers(spark, source_dir, run_ts, reuse=False).strategy_map


def build_security_mart(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                        target: str | None = None) -> DataFrame:
    """Full build of the 25-column target mart (always rebuilt; later checks
    in the same application read this build)."""
    return build_layers(spark, source_dir, run_ts, reuse=False, target=target).mart


def refresh_after_crosswalk_edit(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                                 target: str | None = None) -> DataFrame:
    """Reload both crosswalk seeds and rebuild maps and mart from the staged
    views already exposed, without restaging a table that hasn't changed; then
    validate the mart and store the results in the run-partitioned history
    under the target."""
    from masterbridge.operators.suite import run_checks
    from masterbridge.plans.validation import as_results, mart_checks
    from masterbridge.sources import write_results

    state = sources_state(spark, source_dir)
    staged_sec, staged_cls = (staged_view(spark, source_dir, t) for t in ("securities", "asset_classes"))
    out = target or published_folder(spark, source_dir)
    tables = remap(staged_sec, staged_cls,
                   _load_class_crosswalk(spark, source_dir), _load_strategy_crosswalk(spark, source_dir), out, run_ts)
    checks = as_results(run_checks(spark, "mart", mart_checks(tables["mart"])), "suite", int(run_ts.timestamp()), run_ts)
    write_results(checks, f"{out}/validation")
    # What later checks read.
    build_layers(spark, source_dir, run_ts, reuse=False, target=out, state=state, staged_securities=staged_sec,
                 staged_classes=staged_cls, _class_map=(tables["class_map"], None), _strategy_map=(tables["strategy_map"], None),
                 mart=tables["mart"])
    return tables["mart"]


def class_tree_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes the flattening drops, with the reason (orphan or cycle)."""
    raw = read_source(spark, "asset_classes", source_dir)
    nodes = clean_asset_classes(raw).select("asset_class_code", "parent_class_code")
    reached = build_layers(spark, source_dir).staged_classes.select("asset_class_code")
    return tree_anomalies(nodes, reached, "asset_class_code", "parent_class_code")


def hierarchy_level_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared hierarchy levels that disagree with the computed depth."""
    tree = build_layers(spark, source_dir).staged_classes
    bad = F.col("hierarchy_level").isNull() | (F.col("hierarchy_level") != F.col("resolved_depth"))
    return tree.where(bad).select("asset_class_code", "hierarchy_level", "resolved_depth").distinct()


def unmapped_class_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source class codes that fall to the fallback class or find no class,
    with the number of securities affected."""
    lay = build_layers(spark, source_dir)
    per_code = lay.staged_securities.groupBy("asset_class_code").agg(F.count(F.lit(1)).alias("securities"))
    m = lay.class_map.select(F.col("source_asset_class_code").alias("asset_class_code"),
                             F.lit(True).alias("_hit"), "mapping_method")
    joined = lookup_join(per_code, m, "asset_class_code")
    reason = F.when(F.col("_hit").isNull(), "not_in_tree").when(F.col("mapping_method") == "FALLBACK", "fallback")
    return joined.select(F.col("asset_class_code").alias("source_asset_class_code"), reason.alias("reason"),
                         "securities").where(F.col("reason").isNotNull())


def unmapped_strategy_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged strategy codes that match no strategy-crosswalk key."""
    staged = staging.stage_securities(read_source(spark, "securities", source_dir))
    keys = _load_strategy_crosswalk(spark, source_dir).select(
        F.col("source_strategy_code").alias("sub_asset_class_code")).where(F.col("sub_asset_class_code").isNotNull())
    per_code = (staged.where(F.col("sub_asset_class_code").isNotNull())
                .groupBy("sub_asset_class_code").agg(F.count(F.lit(1)).alias("securities")))
    return (anti_join(per_code, keys, "sub_asset_class_code")
            .select(F.col("sub_asset_class_code").alias("source_strategy_code"), "securities"))


def mapping_method_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart rows by the level-1 and level-2 rules that fired."""
    mart = build_layers(spark, source_dir).mart
    return mart.groupBy(F.col("_L1_MAPPING_METHOD").alias("l1_method"),
                        F.col("_L2_MAPPING_METHOD").alias("l2_method")).agg(F.count(F.lit(1)).alias("securities"))


def target_class_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart securities (and active ones) by target class and strategy."""
    mart = build_layers(spark, source_dir).mart
    return mart.groupBy(F.col("ASSET_CLASS_CODE").alias("asset_class_code"),
                        F.col("STRATEGY_CODE").alias("strategy_code")).agg(
        F.count(F.lit(1)).alias("securities"), F.count_if(F.col("STATUS") == "A").alias("active"))


def unrecognised_security_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged type codes the mart recodes to OTHER, with their counts."""
    staged = staging.stage_securities(read_source(spark, "securities", source_dir))
    known = recognised_codes(SECURITY_TYPE_GROUPS)
    code = F.col("security_type_code")
    return (staged.where(code.isNull() | ~code.isin(known))
            .groupBy("security_type_code").agg(F.count(F.lit(1)).alias("securities")))


def edit_impact(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Mart rows whose class, strategy or mapping rules differ between two
    builds of the same staged feed. Within one build those values depend only
    on the security id and its source class code, so rows pair up on that
    key (NULL-safe) and are compared field by field."""
    cols = ["ASSET_CLASS_CODE", "ASSET_CLASS", "STRATEGY_CODE", "STRATEGY_DESCRIPTION",
            "_L1_MAPPING_METHOD", "_L2_MAPPING_METHOD"]
    key = ["SECURITY_ID", "_SOURCE_ASSET_CLASS_CODE"]
    old = old_mart.select(*key, *cols).distinct()
    new = new_mart.select(*key, *cols).distinct()
    cond = [old[k].eqNullSafe(new[k]) for k in key]
    joined = old.join(new, cond, "full_outer")
    changed = None
    for c in cols:
        diff = ~old[c].eqNullSafe(new[c])
        changed = diff if changed is None else changed | diff
    out = joined.where(changed).select(
        F.coalesce(old["SECURITY_ID"], new["SECURITY_ID"]).alias("security_id"),
        F.coalesce(old["_SOURCE_ASSET_CLASS_CODE"], new["_SOURCE_ASSET_CLASS_CODE"]).alias("source_asset_class_code"),
        *[old[c].alias(f"old_{c.lower().lstrip('_')}") for c in cols],
        *[new[c].alias(f"new_{c.lower().lstrip('_')}") for c in cols],
    )
    return out


def affected_by_edit(staged: DataFrame, old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Staged rows of the securities that an edit may change. `old` and `new` are
    a class map and a strategy crosswalk each.

    The feed has few different pairs of class and strategy code. They are mapped both
    ways, and only securities with a pair that comes out differently are passed on."""
    codes = ["asset_class_code", "sub_asset_class_code"]
    named = staged.withColumn("_pair", F.to_json(F.struct(*codes)))
    pairs = named.select(F.col("_pair").alias("security_id"), *codes).distinct()

    def outcome(class_map: DataFrame, crosswalk: DataFrame) -> DataFrame:
        best = mp.map_strategy(pairs, class_map, crosswalk, DEFAULT_RUN_TS).drop("mapped_at")
        best = best.select("security_id", F.struct(*[c for c in best.columns if c != "security_id"]).alias("_strategy"))
        classed = lookup_join(pairs, mp.class_lookup(class_map), "asset_class_code")
        return lookup_join(classed, best, "security_id").select("security_id", F.struct("_m_code", "_m_class", "_m_method", "_strategy").alias("outcome"))

    before, after = outcome(*old), outcome(*new).withColumnRenamed("outcome", "new_outcome")
    changed = before.join(after, "security_id").where(~F.col("outcome").eqNullSafe(F.col("new_outcome"))).select(F.col("security_id").alias("_pair"))
    hit = lookup_join(named, changed, "_pair", "inner")
    known = lookup_join(staged, hit.where("security_id is not null").select("security_id").distinct(), "security_id", "inner")
    return known.unionByName(hit.where("security_id is null").drop("_pair"))


def crosswalk_edit_impact(spark: SparkSession, source_dir: str, class_crosswalk: DataFrame | None = None,
                          strategy_crosswalk: DataFrame | None = None) -> DataFrame:
    """Securities whose target class, strategy or rule changes when the crosswalks
    are replaced by edited versions: those given, or else the files after an
    edit, `class_crosswalk_edited` and `strategy_crosswalk_edited`. Nothing is published."""
    lay = build_layers(spark, source_dir)
    if class_crosswalk is None and strategy_crosswalk is None:
        class_crosswalk = _load_class_crosswalk(spark, source_dir, name="class_crosswalk_edited")
        strategy_crosswalk = _load_strategy_crosswalk(spark, source_dir, name="strategy_crosswalk_edited")
    edited_map = lay.class_map if class_crosswalk is None else publish_table(
        mp.map_asset_class(lay.staged_classes, class_crosswalk, DEFAULT_RUN_TS), workspace(spark, "edited-class-map"))
    old, new = (lay.class_map, lay.strategy_crosswalk), (edited_map, strategy_crosswalk or lay.strategy_crosswalk)
    rows = affected_by_edit(lay.staged_securities.select("security_id", "asset_class_code", "sub_asset_class_code"), old, new)
    rows = publish_table(rows, workspace(spark, "edited-securities"))

    def mapped(class_map: DataFrame, crosswalk: DataFrame) -> DataFrame:
        strategies = mp.map_strategy(rows, class_map, crosswalk, DEFAULT_RUN_TS)
        return with_maps(rows, class_map, strategies).select(
            F.col("security_id").alias("SECURITY_ID"), F.col("_m_code").alias("ASSET_CLASS_CODE"), F.col("_m_class").alias("ASSET_CLASS"),
            F.col("_s_code").alias("STRATEGY_CODE"), F.col("_s_desc").alias("STRATEGY_DESCRIPTION"), F.col("_m_method").alias("_L1_MAPPING_METHOD"),
            F.col("_s_method").alias("_L2_MAPPING_METHOD"), F.col("asset_class_code").alias("_SOURCE_ASSET_CLASS_CODE"))

    return edit_impact(mapped(*old), mapped(*new))


def propose_class_crosswalk_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """A target class for each unmapped class code: the one that the strategies of
    most of its securities belong to (`backing`; ties go to the lowest code)."""
    lay = build_layers(spark, source_dir)
    unmapped = unmapped_class_codes(spark, source_dir).where("source_asset_class_code is not null").drop("securities")
    order = sort_key(asc("mapping_priority"), asc("target_strategy_code"), asc("target_asset_class_code"))
    owners = best_per_key(lay.strategy_crosswalk.where("source_strategy_code is not null").select(
        F.col("source_strategy_code").alias("sub_asset_class_code"), "target_asset_class_code", "target_strategy_code", "mapping_priority"),
        ["sub_asset_class_code"], order).where("target_asset_class_code is not null").select("sub_asset_class_code", "target_asset_class_code")
    staged = lay.staged_securities.where("security_id is not null").select(
        "security_id", F.col("asset_class_code").alias("source_asset_class_code"), "sub_asset_class_code")
    # One vote per security and class, however often it was delivered.
    votes = lookup_join(lookup_join(staged, unmapped.select("source_asset_class_code"), "source_asset_class_code", "inner"),
                        owners, "sub_asset_class_code", "inner").drop("sub_asset_class_code").distinct()
    counts = votes.groupBy("source_asset_class_code", "target_asset_class_code").agg(F.count(F.lit(1)).alias("backing"))
    winner = best_per_key(counts, ["source_asset_class_code"], sort_key(asc(-F.col("backing")), asc("target_asset_class_code")))
    voters = votes.select("source_asset_class_code", "security_id").distinct().groupBy("source_asset_class_code").agg(F.count(F.lit(1)).alias("with_strategy"))
    return lookup_join(lookup_join(unmapped, winner, "source_asset_class_code"), voters, "source_asset_class_code").select(
        "source_asset_class_code", "reason", F.col("target_asset_class_code").alias("proposed_target_code"),
        F.coalesce("backing", F.lit(0)).alias("backing"), F.coalesce("with_strategy", F.lit(0)).alias("with_strategy"))


def strategy_class_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart securities whose direct strategy belongs to other target classes
    than their level-1 class, counted per (class, strategy's classes, strategy):
    the mapping keeps them DIRECT, so the target system receives a strategy
    outside the security's class. A strategy may belong to several classes."""
    lay = build_layers(spark, source_dir)
    owners = lay.strategy_crosswalk.where(F.col("target_strategy_code").isNotNull()).groupBy(
        "target_strategy_code").agg(F.array_sort(F.collect_set("target_asset_class_code")).alias("strategy_class_codes"))
    direct = lay.mart.where(F.col("_L2_MAPPING_METHOD") == "DIRECT").groupBy(
        F.col("ASSET_CLASS_CODE").alias("asset_class_code"), F.col("STRATEGY_CODE").alias("target_strategy_code")).agg(F.count(F.lit(1)).alias("securities"))
    joined = lookup_join(direct, owners, "target_strategy_code")
    belongs = F.coalesce(F.array_contains("strategy_class_codes", F.col("asset_class_code")), F.lit(False))
    return joined.where(~belongs).select("asset_class_code", F.array_join("strategy_class_codes", ", ").alias("strategy_class_code"),
                                         F.col("target_strategy_code").alias("strategy_code"), "securities")
