"""The securities feed as a stream of deliveries.

Both jobs read delivery files with Structured Streaming and keep their
progress in a checkpoint folder, so a stopped job resumes where it left off.
Each micro-batch is merged by `foreachBatch` into output written under a
folder named for the batch id: a replayed batch (after a failure between
writing and committing) rewrites the same folder with the same content, so
nothing is lost or counted twice. Both merges are associative
and order-free (newest version per id; sums and distinct ids per hour), so
the final result does not depend on batch boundaries or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.functions import strict_cast
from masterbridge.plans.master import COMPACT_EVERY, batch_dir, committed_batches, merge_batch, read_master
from masterbridge.sources import checkpoint_root, workspace
from masterbridge.sources.schemas import RAW_SCHEMAS


# The feed as one table, or as numbered deliveries; other tables' names begin alike.
DELIVERIES = "{securities,securities_[0-9]*}.parquet"


def read_feed_stream(spark: SparkSession, source_dir: str, pattern: str = DELIVERIES,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries in `source_dir` matching `pattern`, as a stream of raw rows.
    Each delivery is a file or a folder of part files. None at all is an error."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir}/{pattern}")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path):
        raise FileNotFoundError(f"nothing matches {source_dir}/{pattern}")
    reader = spark.readStream.schema(RAW_SCHEMAS["securities"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir}/{pattern}")


def _run(stream: DataFrame, merge, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_master(spark: SparkSession, stream: DataFrame, master_path: str, checkpoint: str,
                  compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Consume the stream, merging every batch into the master (see
    `plans.master.merge_batch`), and return the master after the last batch."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, master_path, compact_every)

    _run(stream, merge, checkpoint)
    return read_master(spark, master_path)


def stream_security_master(spark: SparkSession, source_dir: str, target: str | None = None,
                           pattern: str = DELIVERIES) -> DataFrame:
    """Keep a current master of the newest version per security from the
    feed read as a stream; rerunning with the same `target` resumes."""
    checkpoint_root(spark)
    base = target or workspace(spark, "stream_master")
    return stream_master(spark, read_feed_stream(spark, source_dir, pattern), f"{base}/master",
                         f"{base}/_progress")


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Per (load hour, id): rows delivered; NULL load times left out, a load
    time that is not a timestamp fails the batch."""
    loaded = strict_cast("_loaded_at", "timestamp_ntz", "_loaded_at as timestamp")
    return (batch.select(F.date_trunc("hour", loaded).cast("timestamp_ntz").alias("hour_start"), "sec_id")
            .where(F.col("hour_start").isNotNull())
            .groupBy("hour_start", "sec_id").agg(F.count(F.lit(1)).alias("rows")))


PARTIALS_SCHEMA = "hour_start timestamp_ntz, sec_id string, rows bigint"


def _partial_paths(spark: SparkSession, partials_path: str) -> list[str]:
    """The newest folded base of the partials and every batch written after it."""
    bases = committed_batches(spark, f"{partials_path}/base", "v")
    latest = bases[-1] if bases else -1
    paths = [batch_dir(f"{partials_path}/base", latest, "v")] if bases else []
    return paths + [batch_dir(partials_path, b) for b in committed_batches(spark, partials_path) if b > latest]


def _read_partials(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], PARTIALS_SCHEMA)
    return spark.read.schema(PARTIALS_SCHEMA).parquet(*paths)


def read_load_counts(spark: SparkSession, partials_path: str) -> DataFrame:
    """Rows and distinct ids per load hour over every committed batch."""
    parts = _read_partials(spark, _partial_paths(spark, partials_path))
    return parts.groupBy("hour_start").agg(F.sum("rows").alias("rows"),
                                           F.count_distinct("sec_id").alias("distinct_ids"))


def stream_load_counts(spark: SparkSession, stream: DataFrame, partials_path: str, checkpoint: str,
                       compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Consume the stream, storing per-batch hourly partials (folded into a
    new base every `compact_every` batches), and return the hourly counts
    over everything consumed so far."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        hourly_partials(batch).write.mode("overwrite").parquet(batch_dir(partials_path, batch_id))
        bases = [v for v in committed_batches(session, f"{partials_path}/base", "v") if v < batch_id]
        pending = [b for b in committed_batches(session, partials_path)
                   if b <= batch_id and (not bases or b > bases[-1])]
        if len(pending) >= compact_every:
            paths = ([batch_dir(f"{partials_path}/base", bases[-1], "v")] if bases else []) + \
                [batch_dir(partials_path, b) for b in pending]
            folded = _read_partials(session, paths).groupBy("hour_start", "sec_id").agg(F.sum("rows").alias("rows"))
            folded.write.mode("overwrite").parquet(batch_dir(f"{partials_path}/base", batch_id, "v"))

    _run(stream, merge, checkpoint)
    return read_load_counts(spark, partials_path)


def stream_feed_load_counts(spark: SparkSession, source_dir: str, target: str | None = None,
                            pattern: str = DELIVERIES) -> DataFrame:
    """Rows delivered per load hour, late deliveries counted in the hour they
    were loaded; rerunning with the same `target` resumes."""
    checkpoint_root(spark)
    base = target or workspace(spark, "stream_load_counts")
    return stream_load_counts(spark, read_feed_stream(spark, source_dir, pattern), f"{base}/partials",
                              f"{base}/_progress")
