"""The current security master: newest delivered version per security id.

The master lives in a folder as a base (the fold of everything up to some
batch) plus per-batch deltas written after it. Every folder is written once
under a name fixed by its batch id, and a folder counts only once its write
has committed, so a retried or replayed write leaves the same master.
Folding is associative and order-free (newest version per id), so the result
does not depend on how deliveries were split into batches.

Rows merged outside the stream are kept apart, in folds with their own
numbers of which each holds all earlier ones. So a stream and batch jobs can
feed the same master in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.operators.ranking import newest_per_key
from masterbridge.sources.schemas import RAW_SCHEMAS, SECURITIES_COLUMNS

# A new base is folded once this many batch deltas are not yet in it.
COMPACT_EVERY = 8


def version_order(modify_ts: Column, loaded_at: Column) -> Column:
    """Recency of a delivered version: modify time, then load time, both as
    timestamps; NULL (or unparseable) sorts below any value."""
    m = modify_ts.try_cast("timestamp_ntz")
    lo = loaded_at.try_cast("timestamp_ntz")
    return F.struct(m.isNotNull().alias("a"), m.alias("b"), lo.isNotNull().alias("c"), lo.alias("d"))


def current_master(feed: DataFrame, prefer: Column | None = None) -> DataFrame:
    """One row per non-null sec_id: the newest version (partial aggregate, so
    an id delivered a million times costs one row per map task). Of versions
    with the same times, the one with the greatest `prefer` counts."""
    keyed = feed.where(F.col("sec_id").isNotNull())
    recency = F.struct(version_order(F.col("modify_ts"), F.col("_loaded_at")).alias("v"),
                       (F.lit(0) if prefer is None else prefer).alias("p"))
    return newest_per_key(keyed, ["sec_id"], recency).select(*SECURITIES_COLUMNS)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, path: str, prefix: str = "b") -> list[int]:
    """Batch ids whose output folder under `path` holds a completed write."""
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def batch_dir(path: str, batch_id: int, prefix: str = "b") -> str:
    return f"{path}/{prefix}{batch_id:012d}"


def _layout(master_path: str) -> tuple[str, str]:
    return f"{master_path}/base", f"{master_path}/deltas"


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    schema = RAW_SCHEMAS["securities"]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_master(spark: SparkSession, master_path: str) -> DataFrame:
    """The current master: the newest completed base, every committed batch
    delta written after it, and the rows merged outside the stream (newest
    version per sec_id)."""
    base_dir, delta_dir = _layout(master_path)
    bases = committed_batches(spark, base_dir, "v")
    latest = bases[-1] if bases else -1
    paths = [batch_dir(base_dir, latest, "v")] if bases else []
    paths += [batch_dir(delta_dir, b) for b in committed_batches(spark, delta_dir) if b > latest]
    paths += _newest_fold(spark, master_path)
    return current_master(_read(spark, paths))


def merge_batch(batch: DataFrame, batch_id: int, master_path: str, compact_every: int = COMPACT_EVERY) -> None:
    """Merge one batch of deliveries into the master.

    The batch writes only its own newest version per id (work grows with the
    batch, not the master); once `compact_every` deltas are pending they are
    folded with the last base into a new base.
    """
    session = batch.sparkSession
    base_dir, delta_dir = _layout(master_path)
    current_master(batch).write.mode("overwrite").parquet(batch_dir(delta_dir, batch_id))
    bases = [v for v in committed_batches(session, base_dir, "v") if v < batch_id]
    pending = [b for b in committed_batches(session, delta_dir)
               if b <= batch_id and (not bases or b > bases[-1])]
    if len(pending) >= compact_every:
        paths = ([batch_dir(base_dir, bases[-1], "v")] if bases else []) + [batch_dir(delta_dir, b) for b in pending]
        folded = current_master(_read(session, paths))
        folded.repartition("sec_id").write.mode("overwrite").parquet(batch_dir(base_dir, batch_id, "v"))


def _newest_fold(spark: SparkSession, master_path: str) -> list[str]:
    folds = committed_batches(spark, f"{master_path}/folds", "f")
    return [batch_dir(f"{master_path}/folds", folds[-1], "f")] if folds else []


def fold_into_master(rows: DataFrame, master_path: str) -> DataFrame:
    """Merge deliveries into the master outside its stream and return the master."""
    spark = rows.sparkSession
    earlier = _newest_fold(spark, master_path)
    number = committed_batches(spark, f"{master_path}/folds", "f")[-1] + 1 if earlier else 0
    merged = current_master(_read(spark, earlier).unionByName(rows.select(*SECURITIES_COLUMNS)))
    merged.repartition("sec_id").write.mode("overwrite").parquet(batch_dir(f"{master_path}/folds", number, "f"))
    return read_master(spark, master_path)
