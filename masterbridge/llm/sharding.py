"""Deals documents out to shards of nearly equal bytes, keeping equal texts together.

Equal texts form a group that no shard boundary may cut. Groups are dealt by
Karmarkar-Karp differencing: every group starts as a partition of its own with
one filled shard; the two partitions whose fullest and emptiest shards differ
most are combined, the fullest shard of one with the emptiest of the other,
until one partition is left.

The number of partitions is bounded whatever the input: groups below a small
share of all bytes are bundled by hash first, and at most as many groups can
have more than that share. So a corpus of any size is dealt from one table of
at most two rows per bundle, and documents find their shard through it.

A text counts its UTF-8 bytes plus 1; null counts as empty. Repeated rows keep
together as equal texts do. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from masterbridge.llm.common import read_table, stored
from masterbridge.operators.joins import lookup_join

SHARDS = 16
# Bundles of small groups per shard: more give a finer balance, fewer a smaller table.
BUNDLES_PER_SHARD = 1024
# Rows that one task numbers at a time.
CELL_ROWS = 200_000


def differencing(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, so that the sums are nearly equal."""
    # A partition: its sums from the largest down, and the slots of its parts that form each sum.
    sums = [[s] + [0] * (shards - 1) for s in sizes]
    parts: list[tuple] = [()] * len(sizes)
    heap = [(-s, i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        joined = [x + y for x, y in zip(sums[a], reversed(sums[b]), strict=True)]
        order = sorted(range(shards), key=joined.__getitem__, reverse=True)
        sums.append([joined[i] for i in order])
        parts.append((a, b, order))
        sums[a] = sums[b] = []
        heapq.heappush(heap, (sums[-1][-1] - sums[-1][0], len(sums) - 1))
    # Back from the last partition: which shard each slot of its parts went to.
    shard_of: list = [None] * len(sums)
    if sizes:
        shard_of[-1] = list(range(shards))
    for i in range(len(sums) - 1, len(sizes) - 1, -1):
        a, b, order = parts[i]
        placed = [0] * shards
        for slot, shard in zip(order, shard_of[i], strict=True):
            placed[slot] = shard
        shard_of[a], shard_of[b], shard_of[i] = placed, placed[::-1], None
    return [x[0] for x in shard_of[:len(sizes)]]


def deal_to_shards(docs: DataFrame, shards: int = SHARDS, bundles_per_shard: int = BUNDLES_PER_SHARD) -> DataFrame:
    """Per document: doc_id, `size`, `text_crc32` (of the UTF-8 text), its `shard`
    and its `slot` there (each shard's slots run from 0 without a gap)."""
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.xxhash64(text).alias("_group"))
    groups = stored(sized.groupBy("_group").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "shard-groups")
    total = groups.agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).first()
    bundles = shards * bundles_per_shard
    # Large groups stand for themselves; the others share the bundle that their hash names.
    large = F.col("size") > F.lit((total["size"] or 0) // bundles)
    named = groups.withColumn("_bundle", F.when(large, F.col("_group")).otherwise(F.pmod("_group", F.lit(bundles)))).withColumn("_large", large)
    dealt = named.groupBy("_large", "_bundle").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "_large", "_bundle").collect()
    shard = differencing([r["size"] for r in dealt], shards)
    names = docs.sparkSession.createDataFrame([(r["_large"], r["_bundle"], s) for r, s in zip(dealt, shard, strict=True)],
                                              "_large boolean, _bundle long, shard int")
    alone = names.where("_large").select(F.col("_bundle").alias("_group"), F.col("shard").alias("_own"))
    bundled = names.where("not _large").select("_bundle", F.col("shard").alias("_shared"))
    placed = sized.join(F.broadcast(alone), "_group", "left").withColumn("_bundle", F.pmod("_group", F.lit(bundles)))
    placed = placed.join(F.broadcast(bundled), "_bundle", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("_own", "_shared").alias("shard"))
    return numbered(stored(placed, "shard-places"), total["rows"] or 0)


def numbered(placed: DataFrame, rows: int) -> DataFrame:
    """Adds `slot`, the place of each row in its shard. Rows are numbered in cells of
    bounded size, after the rows of the cells before, so no task holds a whole shard."""
    cells = rows // CELL_ROWS + 1
    placed = placed.withColumn("_cell", F.pmod(F.xxhash64("doc_id"), F.lit(cells)))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "_cell").agg(F.count("*").alias("_rows"))
    starts = counts.select("shard", "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("doc_id"))
    joined = lookup_join(placed.withColumn("_within", within), starts, ["shard", "_cell"])
    return joined.select("doc_id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_within") - 1).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All `documents` in 16 shards of nearly equal bytes. `law` names what the shards
    keep equal; such a layout is dealt anew when a shard is added, so `grown_shard` is null."""
    dealt = deal_to_shards(read_table(spark, folder, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
