"""Stream jobs: any batching, restart without loss or double counting."""

from collections import Counter

import pyarrow.parquet as pq

from conftest import data_dir
from masterbridge.plans.master import current_master
from masterbridge.sources import read_source
from masterbridge.streaming.feed_stream import (
    read_feed_stream,
    read_load_counts,
    stream_load_counts,
    stream_master,
)
from masterbridge.plans.feed_jobs import upsert_security_master


def split_feed(src: str, out: str, parts: int, which=None) -> list[str]:
    """Deliveries in reverse order of the table, so late rows come first."""
    table = pq.read_table(f"{src}/securities.parquet")
    n = table.num_rows
    rows = list(range(n))[::-1]
    size = (n + parts - 1) // parts
    paths = []
    for i in (range(parts) if which is None else which):
        idx = rows[i * size:(i + 1) * size]
        path = f"{out}/securities_{i:03d}.parquet"
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def as_set(df):
    return Counter(tuple(r) for r in df.collect())


def test_master_survives_restart(spark, scratch_dir):
    src = f"{data_dir()}/sf0.001"
    inbox = f"{scratch_dir}/inbox"
    import os
    os.makedirs(inbox)
    split_feed(src, inbox, 4, which=[0, 1])
    stream = read_feed_stream(spark, inbox, max_files_per_trigger=1)
    stream_master(spark, stream, f"{scratch_dir}/master", f"{scratch_dir}/progress", compact_every=3)
    split_feed(src, inbox, 4, which=[2, 3])
    final = stream_master(spark, read_feed_stream(spark, inbox, max_files_per_trigger=1),
                          f"{scratch_dir}/master", f"{scratch_dir}/progress", compact_every=3)
    expected = current_master(read_source(spark, "securities", src))
    assert as_set(final) == as_set(expected)
    again = stream_master(spark, read_feed_stream(spark, inbox), f"{scratch_dir}/master", f"{scratch_dir}/progress")
    assert as_set(again) == as_set(expected)
    assert as_set(upsert_security_master(spark, src, f"{scratch_dir}/batch_master")) == as_set(expected)


def test_load_counts_do_not_double_count(spark, scratch_dir):
    import os
    src = f"{data_dir()}/sf0.001"
    inbox = f"{scratch_dir}/inbox"
    os.makedirs(inbox)
    split_feed(src, inbox, 3)
    stream_load_counts(spark, read_feed_stream(spark, inbox, max_files_per_trigger=1),
                       f"{scratch_dir}/partials", f"{scratch_dir}/progress", compact_every=2)
    got = stream_load_counts(spark, read_feed_stream(spark, inbox), f"{scratch_dir}/partials", f"{scratch_dir}/progress")
    raw = read_source(spark, "securities", src)
    from pyspark.sql import functions as F
    expected = (raw.where(F.col("_loaded_at").isNotNull())
                .groupBy(F.date_trunc("hour", F.col("_loaded_at").cast("timestamp_ntz")).cast("timestamp_ntz").alias("h"))
                .agg(F.count(F.lit(1)), F.count_distinct("sec_id")))
    assert as_set(got) == as_set(expected)
    assert as_set(read_load_counts(spark, f"{scratch_dir}/partials")) == as_set(got)
