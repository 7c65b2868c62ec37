"""Feed ids that stand for one instrument, and repair of the identifiers that tell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.functions.text import SPACE_SEPARATORS
from masterbridge.operators.joins import lookup_join
from masterbridge.operators.links import linked_groups
from masterbridge.plans.staging import stage_securities
from masterbridge.plans.master import version_order
from masterbridge.plans.versions import STATE_COLUMNS
from masterbridge.sources import publish_table, published_folder, read_source

# White space at the ends of identifiers: space separators, tabs and line ends.
OUTER_SPACE = "".join(map(chr, SPACE_SEPARATORS)) + "\t\n\x0b\x0c\r\x85\u2028\u2029"
IDENTIFIER_LENGTHS = {"cusip": 9, "isin": 12, "sedol": 7}


def is_clean(code: Column | str) -> Column:
    """Digits and letters A to Z only."""
    return (F.col(code) if isinstance(code, str) else code).rlike(r"\A[0-9A-Z]+\z")


def shared_identifiers(staged: DataFrame) -> DataFrame:
    """Groups of ids that share a whole identifier, directly or through others:
    security_id, group_id (the smallest id) and group_size.

    Each id is linked to the smallest one with the same identifier, not to every
    other, so an identifier that very many ids carry adds one link per id. Identifiers
    of a single id are dropped before any join."""
    codes = F.array(*[F.struct(F.lit(name).alias("kind"), F.when(is_clean(name) & (F.length(name) == size), F.col(name)).alias("code"))
                      for name, size in IDENTIFIER_LENGTHS.items()])
    carried = staged.where("security_id is not null").select("security_id", F.inline(codes)).where("code is not null").distinct()
    shared = carried.groupBy("kind", "code").agg(F.min("security_id").alias("first"), F.max("security_id").alias("last")).where("first <> last")
    links = lookup_join(carried, shared.drop("last"), ["kind", "code"], "inner").select(F.col("security_id").alias("a"), F.col("first").alias("b"))
    groups = linked_groups(links).select(F.col("id").alias("security_id"), F.col("group").alias("group_id"))
    return lookup_join(groups, groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id", "inner").select(
        "security_id", "group_id", "group_size")


def link_duplicate_securities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of the feed and of rows sent again that stand for the same instrument."""
    feed = read_source(spark, "securities", source_dir).unionByName(read_source(spark, "securities_resent", source_dir))
    return shared_identifiers(stage_securities(feed))


def merged(feed: DataFrame, resent: DataFrame) -> DataFrame:
    """One row per instrument: its ids, and of every column the newest value that isn't
    blank. Of equally new values, one that was sent again counts.

    Each column is a maximum over (recency, value), so each task passes on one row
    per instrument, however many deliveries it has."""
    groups = shared_identifiers(stage_securities(feed.unionByName(resent))).select(F.col("security_id").alias("sec_id"), "group_id")
    rows = feed.withColumn("_resent", F.lit(0)).unionByName(resent.withColumn("_resent", F.lit(1))).where("sec_id is not null")
    rows = lookup_join(rows, groups, "sec_id").withColumn("instrument_id", F.coalesce("group_id", "sec_id"))
    recency = version_order(F.col("modify_ts"), F.col("_loaded_at"))
    newest = [F.max(F.when(F.btrim(c, F.lit(OUTER_SPACE)) != "", F.struct(recency.alias("order"), "_resent", F.col(c).alias("value"))))["value"].alias(c) for c in STATE_COLUMNS]
    return rows.groupBy("instrument_id").agg(F.array_sort(F.collect_set("sec_id")).alias("merged_ids"), *newest)


def merge_duplicate_securities(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every instrument of the feed once, published as `merged_securities`."""
    both = merged(read_source(spark, "securities", source_dir), read_source(spark, "securities_resent", source_dir))
    return publish_table(both, f"{target or published_folder(spark, source_dir)}/merged_securities")


def restored_cusips(staged: DataFrame) -> DataFrame:
    """Every unsound CUSIP (not nine digits and letters) with the one to use instead.

    It is the same without white space, or part of a US or Canadian ISIN, or lost its
    leading zeros; otherwise it is lost. Missing ones without such an ISIN are left out."""
    cusip, isin = (F.btrim(c, F.lit(OUTER_SPACE)) for c in ("cusip", "isin"))

    def sound(c: Column) -> Column:
        return F.coalesce(is_clean(c) & (F.length(c) == 9), F.lit(False))

    rules = [("trimmed", sound(cusip), cusip),
             ("from_isin", is_clean(isin) & (F.length(isin) == 12) & F.left(isin, F.lit(2)).isin("US", "CA"), F.substring(isin, 3, 9)),
             ("padded", is_clean(cusip) & (F.length(cusip) < 9), F.lpad(cusip, 9, "0")),
             ("lost", cusip != "", F.lit(None))]
    found = F.coalesce(*[F.when(applies, F.struct(code.cast("string").alias("restored_cusip"), F.lit(method).alias("method"))) for method, applies, code in rules])
    rows = staged.select("security_id", "cusip", "isin").where(~sound(F.col("cusip"))).distinct()
    return rows.withColumn("found", found).where("found is not null").select("security_id", "cusip", "isin", "found.restored_cusip", "found.method")


def restore_cusips(spark: SparkSession, source_dir: str) -> DataFrame:
    """CUSIPs that spreadsheets damaged or the feed lacks, restored where possible."""
    return restored_cusips(stage_securities(read_source(spark, "securities", source_dir)))
