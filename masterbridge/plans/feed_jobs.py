"""Jobs over the raw feed: the current master, late versions, quarantine,
profiling, freshness and classification history."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masterbridge.functions import conversion_fails, epoch_micros, from_epoch_micros, micros_between, normalize_code, strict_cast
from masterbridge.operators.checks import freshness
from masterbridge.operators.joins import lookup_join
from masterbridge.operators.ordered import overlap_flags, prior_max
from masterbridge.operators.ranking import asc, sort_key
from masterbridge.operators.timelines import one_state_per_day
from masterbridge.plans.master import fold_into_master
from masterbridge.plans.staging import TYPED_SECURITY_COLUMNS, stage_securities
from masterbridge.sources import publish_table, published_folder, read_source, workspace

# Point in time for freshness and as-of views when the caller passes none.
DEFAULT_AS_OF = datetime(2027, 1, 1)
DEFAULT_AS_OF_DATE = date(2026, 6, 30)


def upsert_security_master(spark: SparkSession, source_dir: str, master_path: str | None = None) -> DataFrame:
    """Merge all feed deliveries into the master table at `master_path`
    (keyed by sec_id; a late older version never replaces a newer one) and
    return the master. Merging the same deliveries again changes nothing."""
    path = master_path or f"{workspace(spark, 'master')}/security_master"
    return fold_into_master(read_source(spark, "securities", source_dir), path)


def late_versions(feed: DataFrame) -> DataFrame:
    """Rows loaded after a newer version of the same id. newer_modify_ts is
    the greatest modify time among that id's rows loaded strictly earlier.

    A running maximum over each id's deliveries in load order, computed by a
    range-partitioned scan, so an id delivered very often still spreads over
    many tasks.
    """
    rows = feed.select(
        "sec_id",
        F.col("modify_ts").try_cast("timestamp_ntz").alias("modify_ts"),
        F.col("_loaded_at").try_cast("timestamp_ntz").alias("loaded_at"),
    ).where(F.col("sec_id").isNotNull() & F.col("modify_ts").isNotNull() & F.col("loaded_at").isNotNull()).distinct()
    micros = rows.select("sec_id", epoch_micros("modify_ts").alias("_m"), epoch_micros("loaded_at").alias("_l"))
    scanned = prior_max(micros, ["sec_id"], "_l", "_m", "_prior")
    return scanned.where(F.col("_prior") > F.col("_m")).select(
        "sec_id",
        from_epoch_micros("_m").alias("modify_ts"),
        from_epoch_micros("_l").alias("loaded_at"),
        from_epoch_micros("_prior").alias("newer_modify_ts"),
    )


def late_arriving_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows that arrived after a newer version of the same security."""
    return late_versions(read_source(spark, "securities", source_dir))


# Typed raw columns in the order their conversion is checked.
QUARANTINE_ORDER = ["maturity_dt", "price_dt", "coupon_rate", "price_amt", "mkt_cap_amt",
                    "create_ts", "modify_ts", "_loaded_at"]


def rejection_reason(feed: DataFrame) -> Column:
    """Why a raw row cannot be staged (NULL when it can)."""
    types = {raw: t for raw, _, t in TYPED_SECURITY_COLUMNS}
    reason = F.when(F.col("sec_id").isNull(), F.lit("null_id"))
    for c in QUARANTINE_ORDER:
        reason = reason.when(conversion_fails(c, types[c]), F.lit(f"bad_{c}"))
    return reason


def quarantine(feed: DataFrame, target: str) -> dict[str, DataFrame]:
    """Split the feed into staged valid rows and quarantined rows with their
    reason, writing both; every raw row lands in exactly one of them."""
    reason = rejection_reason(feed)
    return {"quarantined": publish_table(feed.withColumn("reason", reason).where("reason is not null"), f"{target}/quarantined"),
            "staged": publish_table(stage_securities(feed.where(reason.isNull())), f"{target}/staged")}


def quarantine_invalid_securities(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Quarantined raw rows with the reason; valid rows are staged separately."""
    out = quarantine(read_source(spark, "securities", source_dir), target or workspace(spark, "quarantine"))
    return out["quarantined"]


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def column_profile(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per column: rows, exact NULLs, approximate distinct non-null values and
    the exact greatest length, all from one scan.

    Each row is unpivoted into (column, value) pairs and aggregated per
    column, so every map task keeps one small sketch per column and the
    shuffle carries only those sketches.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in df.columns])
    agg = df.select(F.inline(pairs)).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )
    # An empty table still reports every column. The aggregate has at most one
    # row per column of the schema, so broadcasting it is bounded.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    out = names.join(F.broadcast(agg), "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("nulls", F.lit(0)).alias("nulls"),
        F.coalesce("distinct_estimate", F.lit(0.0)).alias("distinct_estimate"),
        "max_length",
    )


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every raw securities column."""
    return column_profile(read_source(spark, "securities", source_dir))


FRESHNESS_SOURCES = ["securities", "asset_classes", "security_classifications"]


def source_freshness(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age of the newest delivered row of each raw source, with its status."""
    parts = []
    for name in FRESHNESS_SOURCES:
        newest = read_source(spark, name, source_dir).agg(
            F.max(strict_cast("_loaded_at", "timestamp_ntz", "_loaded_at as timestamp")).alias("newest"))
        age, status = freshness("newest", as_of, warn_hours, error_hours)
        parts.append(newest.select(F.lit(name).alias("source_name"), F.col("newest").alias("newest_loaded_at"),
                                   age.alias("age_hours"), status.alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_gaps(loads: DataFrame, warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Times between neighbouring loads of a source that are longer than `warn_hours`
    (a day or more). `loads` has `source_name` and `at`.

    Such a gap never lies within a day, so only the first and last load of each day
    matter: one row per source and day, however many rows were delivered."""
    days = loads.where("at is not null").groupBy("source_name", F.to_date("at").alias("day")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy("source_name").orderBy("day")
    gaps = days.select("source_name", F.lag("last").over(order).alias("last_load"), F.col("first").alias("next_load"))
    hours = micros_between("last_load", "next_load") / 3.6e9
    return gaps.withColumn("hours", hours).where(F.col("hours") > warn_hours).withColumn(
        "status", F.when(F.col("hours") > error_hours, "error").otherwise("warn"))


def feed_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every period in which a raw source delivered nothing for longer than its freshness limits."""
    loads = [read_source(spark, name, source_dir).select(F.lit(name).alias("source_name"), strict_cast("_loaded_at", "timestamp_ntz", "_loaded_at as timestamp").alias("at"))
             for name in FRESHNESS_SOURCES]
    return load_gaps(reduce(DataFrame.unionByName, loads))


def scheme_variants(classifications: DataFrame) -> DataFrame:
    """Every raw spelling of each scheme with its rows, and how many spellings the scheme has."""
    raw = classifications.where("classification_scheme is not null").groupBy(F.col("classification_scheme").alias("raw_scheme")).agg(F.count(F.lit(1)).alias("rows"))
    named = raw.withColumn("classification_scheme", normalize_code("raw_scheme"))
    spellings = named.groupBy("classification_scheme").agg(F.count(F.lit(1)).alias("spellings"))
    return lookup_join(named, spellings, "classification_scheme", "inner").select(
        "raw_scheme", "classification_scheme", "spellings", "rows", (F.col("raw_scheme") != F.col("classification_scheme")).alias("needs_fix"))


def classification_scheme_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spellings of the classification schemes, to be mended in the feed."""
    return scheme_variants(read_source(spark, "security_classifications", source_dir))


def _classifications(spark: SparkSession, source_dir: str, current_only: bool = False) -> DataFrame:
    c = read_source(spark, "security_classifications", source_dir)
    if current_only:
        c = c.where(F.col("end_dt").isNull())
    return c.select(
        "sec_id",
        normalize_code("classification_scheme").alias("classification_scheme"),
        "classification_code",
        "classification_name",
        strict_cast("effective_dt", "date", "effective_dt as date").alias("effective_date"),
        strict_cast("end_dt", "date", "end_dt as date").alias("end_date"),
    ).where(F.col("sec_id").isNotNull() & F.col("classification_scheme").isNotNull())


def current_classifications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classifications with no end date, one row per distinct content."""
    c = _classifications(spark, source_dir, current_only=True)
    return c.select("sec_id", "classification_scheme", "classification_code", "classification_name",
                    "effective_date").distinct()


def classifications_as_of(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Classifications valid on `as_of` (both ends inclusive)."""
    d = F.lit(as_of).cast("date")
    c = _classifications(spark, source_dir).where(
        F.col("effective_date").isNotNull() & (F.col("effective_date") <= d)
        & (F.col("end_date").isNull() | (F.col("end_date") >= d)))
    return c.distinct()


def overlapping_periods(periods: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Per group, how many distinct periods overlap at least one other.

    Periods are inclusive days, open-ended when `end` is NULL; an empty period
    (end before start) overlaps nothing. In (start, end) order a period
    overlaps another exactly when an earlier one reaches its start or the next
    one starts before it ends; both are found by a range-partitioned scan.
    """
    far = F.lit("9999-12-31").cast("date")
    p = periods.where(F.col(end).isNull() | (F.col(end) >= F.col(start))).select(
        *keys, F.unix_date(F.col(start)).cast("long").alias("_s"),
        F.unix_date(F.coalesce(F.col(end), far)).cast("long").alias("_e"))
    flagged = overlap_flags(p, keys, "_s", "_e", "_overlaps")
    return (flagged.groupBy(*keys).agg(F.count_if(F.col("_overlaps")).alias("overlapping_rows"))
            .where(F.col("overlapping_rows") > 0))


def overlapping_classification_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Securities whose classification periods within one scheme overlap."""
    c = _classifications(spark, source_dir).where(F.col("effective_date").isNotNull()).distinct()
    return overlapping_periods(c, ["sec_id", "classification_scheme"], "effective_date", "end_date")


def classification_history(classifications: DataFrame) -> DataFrame:
    """Periods that never overlap, for each security and scheme.

    On each day the classification that took effect last holds; of several from the
    same day, the one loaded last, then the lowest code and name."""
    c = classifications.where("sec_id is not null and classification_scheme is not null and effective_dt is not null").select(
        "sec_id", normalize_code("classification_scheme").alias("classification_scheme"), "classification_code", "classification_name",
        strict_cast("effective_dt", "date", "effective_dt as date").alias("effective_date"),
        strict_cast("end_dt", "date", "end_dt as date").alias("end_date"),
        F.col("_loaded_at").try_cast("timestamp_ntz").alias("loaded_at"))
    order = sort_key(asc(-epoch_micros("loaded_at")), asc("classification_code"), asc("classification_name"))
    return one_state_per_day(c, ["sec_id", "classification_scheme"], "effective_date", "end_date", ["classification_code", "classification_name"], order)


def build_classification_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The classification of every security on every day, published as `classification_history`."""
    history = classification_history(read_source(spark, "security_classifications", source_dir))
    return publish_table(history, f"{target or published_folder(spark, source_dir)}/classification_history")


def unclassified_securities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Securities (non-null ids of the feed) with no current classification in
    any scheme, with how many feed rows carry each id."""
    feed = read_source(spark, "securities", source_dir).where(F.col("sec_id").isNotNull())
    per_id = feed.groupBy("sec_id").agg(F.count(F.lit(1)).alias("rows"))
    current = current_classifications(spark, source_dir).select("sec_id").distinct()
    return per_id.join(current, "sec_id", "left_anti")
