"""Sinks: views, replaced tables, the results history and the shared workspace."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (SparkContext checkpoint dir, else the
    `spark.checkpoint.dir` setting). Jobs write their tables and stream
    progress below it, so everything survives the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/masterbridge/{job}-{uuid.uuid4().hex[:12]}"


# Which state of which input each exposed view was built from, per application.
_VIEW_ORIGINS: dict[tuple[str, str], object] = {}


def publish_view(df: DataFrame, name: str, origin: object = None) -> DataFrame:
    """Expose a lazy result as a temporary view (no data is stored),
    remembering what it was built from."""
    df.createOrReplaceTempView(name)
    if origin is not None:
        _VIEW_ORIGINS[(df.sparkSession.sparkContext.applicationId, name)] = origin
    return df


def exposed_view(spark: SparkSession, name: str, origin: object) -> DataFrame | None:
    """The view `name` if it is exposed and was built from `origin`."""
    key = (spark.sparkContext.applicationId, name)
    if _VIEW_ORIGINS.get(key) == origin and spark.catalog.tableExists(name):
        return spark.table(name)
    return None


def published_folder(spark: SparkSession, source_dir: str) -> str:
    """Where the tables built from a source folder are published unless a job is
    told otherwise: the same place in the shared warehouse for every application."""
    name = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/masterbridge/{name}"


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the completely written versions of a published table, oldest
    first. All but the last may be removed once nothing reads them."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "v*/_SUCCESS"))
    return sorted(status.getPath().getParent().toString() for status in done or [])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a published table, from any application."""
    versions = table_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no table has been published at {path}")
    return spark.read.parquet(versions[-1])


def published_from(spark: SparkSession, path: str) -> str | None:
    """The `origin` noted with the current version of a published table."""
    versions = table_versions(spark, path)
    return versions[-1].rpartition("-")[2] if versions else None


def publish_table(df: DataFrame, path: str, origin: str = "") -> DataFrame:
    """Fully replace the table at `path` and return it read back from storage,
    which also cuts the lineage for the jobs that read it next.

    Every version has a folder of its own below `path` and counts only once its
    write has completed. So readers never see half a table, a failed write
    leaves the table as it was, and who reads an old version can finish. `origin`
    (letters and digits) notes what it was made from; see `published_from`."""
    return publish_counted(df, path, origin)[0]


def publish_counted(df: DataFrame, path: str, origin: str = "") -> tuple[DataFrame, int]:
    """`publish_table`, also returning the number of rows written (an observed
    metric of the write itself, so no extra job)."""
    spark = df.sparkSession
    versions = table_versions(spark, path)
    number = int(versions[-1].rpartition("/v")[2].partition("-")[0]) + 1 if versions else 1
    version = f"{path}/v{number:08d}-{uuid.uuid4().hex[:8]}-{origin}"
    obs = Observation("published")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(version)
    return spark.read.parquet(version), int(obs.get["rows"])


def write_results(results: DataFrame, path: str) -> DataFrame:
    """Store validation results in a history partitioned by run_id.

    Only the partitions of the runs being written are replaced (dynamic
    partition overwrite), so writing a run again, or rerunning after a stop,
    never duplicates it; a job commit is atomic per write. Rows are range
    partitioned on (run, check) first: each run lands in few files, and a
    very large run is still written by several tasks.
    """
    (
        results.distinct()
        .repartitionByRange("run_id", "runner", "suite", "check_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )
    return results.sparkSession.read.parquet(path)


def newest_run(history: DataFrame) -> DataFrame:
    """One row: the run_id with the greatest run_started_at, ties to the
    greater run_id."""
    best = history.agg(F.max(F.struct("run_started_at", "run_id")).alias("best"))
    return best.select(F.col("best.run_id").alias("run_id"))


def latest_results(history: DataFrame) -> DataFrame:
    """The rows of the newest run only (a one-row broadcast semi join)."""
    return history.join(F.broadcast(newest_run(history)), "run_id", "left_semi")
