"""Validation runs that are kept, and what changed since earlier ones."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.operators.suite import run_suites
from masterbridge.plans.history import CHECK_KEY, load_history
from masterbridge.plans.layers import PublishedLayers
from masterbridge.plans.validation import as_results, suites
from masterbridge.sources import workspace, write_results
from masterbridge.sources.readers import table_state


def compare_with_earlier(run: DataFrame, history: DataFrame) -> DataFrame:
    """The checks of one run, each with the newest earlier run that holds it.

    Runs may lack checks, so that isn't always the run before. `change` is 'new'
    for a check that no earlier run holds, else 'broken', 'mended' or 'same',
    where only the status 'pass' is sound. The run has one row per check, which
    is what the history is filtered by before each check's newest row is taken."""
    now = F.broadcast(run.select(*[F.col(c).alias(f"_{c}") for c in [*CHECK_KEY, "run_started_at", "run_id"]]))
    same_check = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CHECK_KEY]
    earlier = history.join(now, [*same_check, F.struct("run_started_at", "run_id") < F.struct("_run_started_at", "_run_id")])
    newest = earlier.groupBy(*CHECK_KEY).agg(F.max_by(F.struct("run_id", "status"), F.struct("run_started_at", "run_id")).alias("_before"))
    newest = newest.select(*[F.col(c).alias(f"_{c}") for c in CHECK_KEY], "_before")
    was, now_passes = F.col("_before.status").eqNullSafe("pass"), F.col("status").eqNullSafe("pass")
    change = (F.when(F.col("_before").isNull(), "new").when(was & ~now_passes, "broken")
              .when(~was & now_passes, "mended").otherwise("same"))
    return run.join(F.broadcast(newest), same_check, "left").select(
        "suite", "check_name", "status", F.col("failures").alias("observed"), F.col("_before.run_id").alias("previous_run_id"),
        F.col("_before.status").alias("previous_status"), change.alias("change"))


def record_validation_run(spark: SparkSession, source_dir: str, history_dir: str | None = None, run_id: int | None = None) -> DataFrame:
    """Check the published layers, keep the run, and report what broke or was mended.

    `history_dir` is the folder of the lasting history, which a nightly job names each
    time; where it holds none yet, or none is named, the history starts as the delivered
    `test_results`. A run gets the next free id, or replaces the run of the `run_id` given."""
    folder = history_dir or workspace(spark, "validation-history")
    path = f"{folder.rstrip('/')}/test_results.parquet"
    started = table_state(spark, folder, "test_results")
    history = load_history(spark, folder) if started else write_results(load_history(spark, source_dir), path)
    last = history.agg(F.max("run_id").alias("run_id"), F.max(F.unix_micros("run_started_at")).alias("micros")).first()
    now = datetime.now(timezone.utc)
    if last["micros"] is not None:
        now = max(now, datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=last["micros"] + 1))
    number = run_id if run_id is not None else (last["run_id"] or 0) + 1
    run = as_results(run_suites(spark, suites(PublishedLayers(spark, source_dir))), "suite", number, now)
    write_results(run, path)
    return compare_with_earlier(run, load_history(spark, folder).where(F.col("run_id") != number))
