"""A mart that keeps its guarantees on a dirty feed: one row per security, every
class accepted, every mapping traceable, invalid rows set aside."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.operators.joins import anti_join, lookup_join
from masterbridge.operators.ranking import asc, best_per_key, sort_key
from masterbridge.operators.tiers import Tier, resolve_tiers
from masterbridge.plans.feed_jobs import rejection_reason
from masterbridge.plans.layers import build_layers, sources_state
from masterbridge.plans.mapping import (
    FALLBACK_STRATEGY_CODE,
    FALLBACK_STRATEGY_DESC,
    class_lookup,
    default_strategy_per_class,
    with_fallback_class,
)
from masterbridge.plans.mart import mart_rows
from masterbridge.plans.master import current_master
from masterbridge.plans.staging import stage_securities
from masterbridge.plans.versions import version_conflicts
from masterbridge.sources import publish_table, published_folder, published_from, read_as_delivered, read_published, read_source
from masterbridge.sources.schemas import ACCEPTED_CLASS_CODES, MART_CONTRACT


def valid_rows(feed: DataFrame) -> DataFrame:
    return feed.where(rejection_reason(feed).isNull())


def invalid_rows(feed: DataFrame) -> DataFrame:
    return feed.withColumn("reason", rejection_reason(feed)).where("reason is not null")


def guaranteed_mart(securities: DataFrame, class_map: DataFrame, strategy_crosswalk: DataFrame, run_ts: datetime) -> DataFrame:
    """The mart over raw rows that are valid and unique per id.

    A class that is unmapped, or mapped to a code that the target doesn't accept,
    becomes the fallback class before strategies are chosen. As no id repeats, each
    row's strategy is looked up in place: the feed is neither grouped nor joined to
    a map of its own size."""
    accepted = class_map.where(F.col("target_asset_class_code").isin(ACCEPTED_CLASS_CODES))
    classed = with_fallback_class(lookup_join(stage_securities(securities), class_lookup(accepted), "asset_class_code"))
    order = sort_key(asc("mapping_priority"), asc("target_strategy_code"), asc("target_strategy_desc"))
    direct = best_per_key(strategy_crosswalk.where("source_strategy_code is not null"), ["source_strategy_code"], order)
    fields, rows = {"_s_code": "target_strategy_code", "_s_desc": "target_strategy_desc"}, strategy_crosswalk.count()
    tiers = [Tier("DIRECT", direct, "sub_asset_class_code", "source_strategy_code", fields, rows),
             Tier("ASSET_CLASS_DEFAULT", default_strategy_per_class(strategy_crosswalk), "_m_code", "target_asset_class_code", fields, rows)]
    fallback = {"_s_code": F.lit(FALLBACK_STRATEGY_CODE), "_s_desc": F.lit(FALLBACK_STRATEGY_DESC)}
    return mart_rows(resolve_tiers(classed, tiers, fallback, "FALLBACK", "_s_method"), run_ts)


def publish_guaranteed_mart(spark: SparkSession, source_dir: str, run_ts: datetime | None = None, target: str | None = None) -> DataFrame:
    """Publish the newest valid version of every security as `guaranteed_mart`, and
    the rows that can't be staged, with their reason, as `invalid_securities`."""
    feed, layers = read_source(spark, "securities", source_dir), build_layers(spark, source_dir)
    out = target or published_folder(spark, source_dir)
    origin = _origin(spark, source_dir)
    publish_table(invalid_rows(feed), f"{out}/invalid_securities")
    mart = guaranteed_mart(current_master(valid_rows(feed)), layers.class_map, layers.strategy_crosswalk, run_ts or datetime.now(timezone.utc))
    return publish_table(mart, f"{out}/guaranteed_mart", origin)


def _origin(spark: SparkSession, source_dir: str) -> str:
    """Names the present state of the tables that the mart is built from."""
    return hashlib.sha256(repr(sources_state(spark, source_dir)).encode()).hexdigest()[:16]


COMPARED = [name for name, _, _ in MART_CONTRACT if name not in ("SECURITY_ID", "_TRANSFORMATION_TS")]


def resent_changes(feed: DataFrame, resent: DataFrame, class_map: DataFrame, strategy_crosswalk: DataFrame, run_ts: datetime) -> DataFrame:
    """New and changed mart rows once rows were sent again, with `change` ('insert'
    or 'update') and the `changed_columns` of an update.

    Only securities with a valid row among those sent again can change, so only
    their rows of the feed are mapped, before and after."""
    fresh = valid_rows(resent)
    known = lookup_join(valid_rows(feed), fresh.select("sec_id").distinct(), "sec_id", "inner").select(*feed.columns)
    # Of equally new versions, one that was sent again counts.
    both = known.withColumn("_resent", F.lit(0)).unionByName(fresh.withColumn("_resent", F.lit(1)))
    before = guaranteed_mart(current_master(known), class_map, strategy_crosswalk, run_ts)
    after = guaranteed_mart(current_master(both, F.col("_resent")), class_map, strategy_crosswalk, run_ts)
    before = before.select("SECURITY_ID", F.struct(*COMPARED).alias("_before"))
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), c) for c in sorted(COMPARED)]))
    found = after.join(before, "SECURITY_ID", "left").withColumn("changed_columns", F.when(F.col("_before").isNotNull(), differs))
    return found.where("changed_columns is null or size(changed_columns) > 0").select(
        F.when(F.col("_before").isNull(), "insert").otherwise("update").alias("change"), "changed_columns", *after.columns)


def apply_resent_feed(spark: SparkSession, source_dir: str, run_ts: datetime | None = None, target: str | None = None) -> DataFrame:
    """Bring the published `guaranteed_mart` up to date with the rows that were sent
    again, and return what the target system has to change.

    The stored mart is the base if it comes from the present tables, else it is built
    first. Applying the same rows again leaves it as it is. Rows that can't be staged are
    published as `invalid_resent_securities`, the changes as `resent_changes`."""
    feed, resent, layers = (*(read_source(spark, t, source_dir) for t in ("securities", "securities_resent")), build_layers(spark, source_dir))
    out, origin = target or published_folder(spark, source_dir), _origin(spark, source_dir)
    path, run_ts = f"{out}/guaranteed_mart", run_ts or datetime.now(timezone.utc)
    mart = read_published(spark, path) if published_from(spark, path) == origin else publish_guaranteed_mart(spark, source_dir, run_ts, out)
    publish_table(invalid_rows(resent), f"{out}/invalid_resent_securities")
    changes = publish_table(resent_changes(feed, resent, layers.class_map, layers.strategy_crosswalk, run_ts), f"{out}/resent_changes")
    kept = anti_join(mart, changes, "SECURITY_ID")
    publish_table(kept.unionByName(changes.select(*mart.columns)), path, origin)
    return changes


def reconcile(published: DataFrame, expected: DataFrame, uncertain: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """How the published rows agree with the expected ones, column by column.

    `expected` has one row per id; ids in `uncertain` have versions that tie, so
    their expected row could be another. Each published row counts once per column.
    `expected_rows`, if known, is at least the number of expected rows."""
    known = expected.join(uncertain.select(F.col("sec_id").alias("SECURITY_ID"), F.lit(True).alias("_uncertain")), "SECURITY_ID", "left")
    known = known.select("SECURITY_ID", "_uncertain", F.struct(*COMPARED).alias("_expected"))
    rows = lookup_join(published.select("SECURITY_ID", *COMPARED), known, "SECURITY_ID", lookup_rows=expected_rows)
    missing, ambiguous = F.col("_expected").isNull(), F.coalesce("_uncertain", F.lit(False))

    def outcome(c: str) -> Column:
        ours, theirs = F.col(f"_expected.{c}"), F.col(c)
        return (F.when(missing, "no_source").when(ambiguous, "ambiguous").when(theirs.eqNullSafe(ours), "matching")
                .when(theirs.isNull(), "missing").when(ours.isNull(), "unexpected").otherwise("different"))

    kinds = ["matching", "missing", "unexpected", "different", "ambiguous", "no_source"]
    counts = rows.agg(*[F.struct(*[F.count_if(outcome(c) == k).alias(k) for k in kinds]).alias(c) for c in COMPARED])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), *[F.col(c)[k].alias(k) for k in kinds]) for c in COMPARED])))


def reconcile_published_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The `published_mart` table against what the current feed gives; nothing is published."""
    delivered, layers = read_source(spark, "securities", source_dir), build_layers(spark, source_dir)
    feed, feed_rows = valid_rows(delivered), delivered.count()
    expected = guaranteed_mart(current_master(feed), layers.class_map, layers.strategy_crosswalk, layers.run_ts)
    return reconcile(read_as_delivered(spark, "published_mart", source_dir), expected, version_conflicts(feed), feed_rows)
