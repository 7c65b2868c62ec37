"""The size-checked lookup join gives the same rows on every path."""

from collections import Counter

from pyspark.sql import functions as F

from masterbridge.operators.joins import lookup_join


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_shuffled_join_equals_plain_join(spark):
    probe = spark.createDataFrame(
        [("HOT", i) for i in range(3000)] + [(f"k{i % 50}", i) for i in range(2000)] + [(None, -1)] * 5,
        "k string, v long")
    lookup = spark.createDataFrame([("HOT", "h")] + [(f"k{i}", f"x{i}") for i in range(0, 50, 2)],
                                   "k string, label string")
    plain = probe.join(lookup, "k", "left")
    split = lookup_join(probe, lookup, "k", "left", max_broadcast_rows=0)
    small = lookup_join(probe, lookup, "k", "left")
    assert rows(split) == rows(plain) == rows(small)
    inner = lookup_join(probe, lookup, "k", "inner", max_broadcast_rows=0)
    assert rows(inner) == rows(probe.join(lookup, "k", "inner"))


def test_small_lookup_is_broadcast(spark):
    probe = spark.range(1000).selectExpr("cast(id % 7 as string) as k")
    lookup = spark.createDataFrame([("1", "a")], "k string, label string")
    plan = lookup_join(probe, lookup, "k")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_hot_keys_are_split_and_missing_keys_spread(spark):
    """With a lookup too large to broadcast, both sides are read once. A key with half the rows
    is joined by several tasks, and rows without a key don't meet in one."""
    probe = spark.range(40_000).selectExpr(
        "case when id % 4 = 0 then null when id % 2 = 0 then 'k' || id else 'HOT' end as k", "id as v", "repeat('x', 200) as filler").repartition(8)
    lookup = spark.range(0, 40_000).selectExpr("if(id = 1, 'HOT', 'k' || id) as k", "id as label")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = lookup_join(probe, lookup, "k", max_broadcast_rows=0)
        sizes = Counter((r.part, r.k) for r in joined.withColumn("part", F.spark_partition_id()).collect())
        got = joined.select(F.count("*"), F.count("label"), F.sum("v")).first()
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert tuple(got) == (40_000, 30_000, sum(range(40_000)))
    assert "skew=true" in plan and plan.count("Range (0, 40000") == 2
    assert max(n for (_, k), n in sizes.items() if k == "HOT") < 20_000 and max(n for (_, k), n in sizes.items() if k is None) < 5_000
