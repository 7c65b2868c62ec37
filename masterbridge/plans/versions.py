"""What the deliveries of a security say about its past and its present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.operators.joins import lookup_join
from masterbridge.operators.periods import periods
from masterbridge.operators.ranking import newest_per_key
from masterbridge.plans.master import version_order
from masterbridge.sources import publish_table, published_folder, read_source
from masterbridge.sources.schemas import SECURITIES_COLUMNS

STATE_COLUMNS = [c for c in SECURITIES_COLUMNS if c not in ("sec_id", "modify_ts", "_loaded_at")]


def security_history(feed: DataFrame) -> DataFrame:
    """Every lasting state of every security with the period in which it held.

    Versions take their place by modify time, whenever they arrived; of several with
    the same modify time the one loaded last counts."""
    versions = feed.select("sec_id", F.col("modify_ts").try_cast("timestamp_ntz").alias("_at"), "_loaded_at", *STATE_COLUMNS)
    versions = versions.where("sec_id is not null and _at is not null")
    recency = version_order(F.lit(None), F.col("_loaded_at"))
    return periods(newest_per_key(versions, ["sec_id", "_at"], recency).drop("_loaded_at"), ["sec_id"], "_at")


def build_security_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The history of every security, published as `security_history`."""
    history = security_history(read_source(spark, "securities", source_dir))
    return publish_table(history, f"{target or published_folder(spark, source_dir)}/security_history")


def version_conflicts(feed: DataFrame) -> DataFrame:
    """Ids whose newest versions tie on both times but differ, with the number of
    different `versions` and the columns in which they do.

    Ids are looked for by a hash of each row first; only rows of those found are compared.
    Equal rows are merged. Then each id and pair of times is one row of minima,
    maxima and counts, of which the newest per id counts; so no id's versions meet in
    one task, however often it was delivered."""
    def time(column: str):
        return F.col(column).try_cast("timestamp_ntz")

    rows = feed.where("sec_id is not null").select("sec_id", time("modify_ts").alias("modify_ts"), time("_loaded_at").alias("loaded_at"), *STATE_COLUMNS)
    # Hashes skip NULLs, so what is NULL goes in as well.
    content = F.xxhash64(*STATE_COLUMNS, *[F.col(c).isNull() for c in STATE_COLUMNS])
    hashed = rows.select("sec_id", "modify_ts", "loaded_at", content.alias("content")).groupBy("sec_id", "modify_ts", "loaded_at")
    tied = hashed.agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low != high").select("sec_id").distinct()
    rows = lookup_join(rows, tied, "sec_id", "inner").distinct()
    spread = rows.groupBy("sec_id", "modify_ts", "loaded_at").agg(
        F.count(F.lit(1)).alias("versions"), *[F.struct(F.min(c).alias("low"), F.max(c).alias("high"), F.count(c).alias("filled")).alias(c) for c in STATE_COLUMNS])
    differs = [F.when((F.col(f"{c}.low") != F.col(f"{c}.high")) | F.col(f"{c}.filled").between(1, F.col("versions") - 1), c) for c in sorted(STATE_COLUMNS)]
    spread = spread.select("sec_id", "modify_ts", "loaded_at", "versions", F.array_compact(F.array(*differs)).alias("differing_columns"))
    newest = newest_per_key(spread, ["sec_id"], version_order(F.col("modify_ts"), F.col("loaded_at")))
    return newest.where("versions > 1").select("sec_id", "modify_ts", "loaded_at", "versions", "differing_columns")


def duplicate_version_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conflicts among the newest versions in the feed and the rows sent again."""
    return version_conflicts(read_source(spark, "securities", source_dir).unionByName(read_source(spark, "securities_resent", source_dir)))
