"""Analytics over the validation-results history.

A run ingested twice appears as exact copies of its rows, so every job first
removes identical rows (a partial aggregate: copies collapse in each map task
before the shuffle). Status text is compared exactly: only 'pass', 'fail'
and 'warn' are outcomes; anything else, NULL included, counts as errored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from masterbridge.operators.joins import lookup_join
from masterbridge.operators.sequences import consecutive_changes
from masterbridge.operators.suite import summarize
from masterbridge.sources import latest_results, read_source, workspace, write_results

CHECK_KEY = ["runner", "suite", "check_name"]


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored results with identical repeated rows removed."""
    return read_source(spark, "test_results", source_dir).distinct()


def declared_category(name: Column) -> Column:
    """Quality category of a declared test from keywords in its name; the
    first matching rule wins."""
    n = F.lower(name)
    return (F.when(n.contains("unique"), "Uniqueness")
            .when(n.contains("not_null"), "Completeness")
            .when(n.contains("accepted_values"), "Validity")
            .when(n.contains("equal_rowcount") | n.contains("reconciliation"), "Reconciliation")
            .when(n.contains("relationship"), "Referential Integrity")
            .when(n.contains("expression"), "Business Rule")
            .otherwise("Other"))


def category(runner: Column, check_name: Column, check_category: Column) -> Column:
    """Declared tests by name keywords; suite checks by their suite's category."""
    return F.when(runner == "declared", declared_category(check_name)).otherwise(check_category)


def pass_rate(passed: Column, total: Column) -> Column:
    """passed / max(total, 1) * 100, rounded half-up to one decimal (exact
    decimal arithmetic, so 6.25 becomes 6.3)."""
    ratio = passed.cast("decimal(20,0)") * F.lit(100) / F.greatest(total, F.lit(1)).cast("decimal(20,0)")
    return F.round(ratio, 1).cast("double")


def categorize(results: DataFrame) -> DataFrame:
    """One row per (runner, check_name) with its quality category."""
    cat = category(F.col("runner"), F.col("check_name"), F.col("check_category"))
    return results.groupBy("runner", "check_name").agg(F.max(cat).alias("category"))


def categorize_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality category of every reported check."""
    return categorize(read_source(spark, "test_results", source_dir))


def run_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passed, failed, warned, errored and total per run and runner."""
    return summarize(load_history(spark, source_dir), ["run_id", "runner"])


def suite_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome counts per run and suite; declared tests form 'declared_tests'."""
    h = load_history(spark, source_dir)
    h = h.withColumn("suite", F.when(F.col("runner") == "declared", F.lit("declared_tests")).otherwise(F.col("suite")))
    return summarize(h, ["run_id", "suite"])


def verdicts(history: DataFrame) -> DataFrame:
    """Verdict and pass rate of every run; warnings and errors never fail a run."""
    s = F.col("status")
    agg = history.groupBy("run_id").agg(
        F.max("run_started_at").alias("run_started_at"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "pass").alias("passed"),
        F.count_if(s == "fail").alias("failed"),
    )
    return agg.select("run_id", "run_started_at", "total", "passed", "failed",
                      pass_rate(F.col("passed"), F.col("total")).alias("pass_rate"),
                      F.when(F.col("failed") == 0, "PASSED").otherwise("FAILED").alias("verdict"))


def run_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall verdict and pass rate of every validation run."""
    return verdicts(load_history(spark, source_dir))


def category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and category: checks, passed, failed (every non-pass) and rate."""
    h = load_history(spark, source_dir)
    # Every row takes its check's category (one per runner and check name).
    h = lookup_join(h, categorize(h), ["runner", "check_name"])
    cat = F.coalesce(F.col("category"), F.lit("Other"))
    agg = h.groupBy("run_id", cat.alias("category")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "pass").alias("passed"))
    return agg.select("run_id", "category", "total", "passed", (F.col("total") - F.col("passed")).alias("failed"),
                      pass_rate(F.col("passed"), F.col("total")).alias("pass_rate"))


def latest_run_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest run's rows, identical repeats removed."""
    return latest_results(load_history(spark, source_dir))


def report(history: DataFrame) -> DataFrame:
    """Per runner of the newest run: outcome counts, pass rate and verdict."""
    newest = latest_results(history)
    counts = summarize(newest, ["run_id", "runner"])
    return counts.select("run_id", "runner", "passed", "failed", "warned", "errored", "total",
                         pass_rate(F.col("passed"), F.col("total")).alias("pass_rate"),
                         F.when(F.col("failed") == 0, "PASSED").otherwise("FAILED").alias("verdict"))


def latest_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report-only mode: the newest run summarised from stored results."""
    return report(load_history(spark, source_dir))


# Accuracy of the percentile sketch: rank error about 1/10000 of the values.
PERCENTILE_ACCURACY = 10_000


def check_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each check's run time."""
    h = load_history(spark, source_dir)
    agg = h.groupBy("runner", "check_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("execution_time", [0.5, 0.95], PERCENTILE_ACCURACY).alias("p"),
        F.max("execution_time").alias("max_seconds"),
    )
    return agg.select("runner", "check_name", "runs", F.col("p")[0].alias("p50_seconds"),
                      F.col("p")[1].alias("p95_seconds"), "max_seconds")


def status_history(history: DataFrame) -> DataFrame:
    """Per check: runs, failed runs, status flips between consecutive runs
    (by start time, then run id) and the latest status."""
    seq = consecutive_changes(history, CHECK_KEY, ["run_started_at", "run_id"], "status", flag="fail")
    return seq.select(*CHECK_KEY, F.col("rows").alias("runs"), F.col("flagged").alias("failed_runs"),
                      F.col("changes").alias("status_changes"), F.col("last.value").alias("last_status"),
                      F.col("last.run_id").alias("last_run_id"))


def check_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure counts, status flips and latest status of every check."""
    return status_history(load_history(spark, source_dir))


def slowest_checks(history: DataFrame, k: int = 5) -> DataFrame:
    """Top-k slowest checks of every run (a per-run limit applied before
    the shuffle, so each task sends at most k rows per run)."""
    w = Window.partitionBy("run_id").orderBy(
        F.col("execution_time").desc_nulls_last(), F.col("runner").asc_nulls_first(),
        F.col("suite").asc_nulls_first(), F.col("check_name").asc_nulls_first())
    ranked = history.select("run_id", "runner", "suite", "check_name", "execution_time",
                            F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("run_id", "rank", "runner", "suite", "check_name",
                                                   "execution_time")


def slowest_checks_per_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five slowest checks of every validation run."""
    return slowest_checks(load_history(spark, source_dir))


def append_history(results: DataFrame, history_path: str) -> DataFrame:
    """Write each run's distinct rows once into the history (replacing a run
    already stored) and report what is stored for the runs written."""
    runs = results.select("run_id").distinct()
    stored = write_results(results, history_path)
    written = stored.join(runs, "run_id", "left_semi")
    return written.groupBy("run_id").agg(F.max("run_started_at").alias("run_started_at"),
                                         F.count(F.lit(1)).alias("rows_written"))


def append_results_history(spark: SparkSession, source_dir: str, history_path: str | None = None) -> DataFrame:
    """Append the reported results to a run-partitioned history."""
    path = history_path or f"{workspace(spark, 'history')}/test_results"
    return append_history(read_source(spark, "test_results", source_dir), path)

