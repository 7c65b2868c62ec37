"""Physical plans: pruned scans, pushed filters, broadcast crosswalks,
partial aggregation and no Python in the build."""

from conftest import data_dir
from masterbridge.operators.ranking import asc, best_per_key, sort_key
from masterbridge.plans.layers import build_layers
from masterbridge.plans.staging import stage_securities
from masterbridge.sources import read_source
from pyspark.sql import functions as F


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    raw = read_source(spark, "securities", f"{data_dir()}/sf0.001")
    df = stage_securities(raw).where(F.col("security_id") == "SX1").select("security_id", "asset_class_code")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(sec_id), EqualTo(sec_id,SX1)]" in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "sec_id" in read_schema and "asset_cls_code" in read_schema and "sec_name" not in read_schema


def test_mart_plan_broadcasts_small_maps_and_has_no_python(spark):
    lay = build_layers(spark, f"{data_dir()}/sf0.001")
    text = plan(lay.mart)
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    from masterbridge.plans.mart import build_mart, DEFAULT_RUN_TS
    built = plan(build_mart(lay.staged_securities, lay.class_map, lay.strategy_map, DEFAULT_RUN_TS))
    assert "BroadcastHashJoin" in built and "SortMergeJoin" not in built


def test_best_per_key_is_a_partial_aggregate(spark):
    df = spark.range(1000).selectExpr("cast(id % 3 as string) as k", "id as p")
    text = plan(best_per_key(df, ["k"], sort_key(asc("p"))))
    assert "partial_min_by" in text and "Window" not in text


def test_only_narrow_small_scans_are_spread(spark, scratch_dir):
    from masterbridge.sources.readers import spread_narrow_scan

    cores = spark.sparkContext.defaultParallelism
    spark.range(1000).coalesce(1).write.parquet(f"{scratch_dir}/narrow")
    spark.range(1000).repartition(cores).write.parquet(f"{scratch_dir}/wide")
    narrow = spread_narrow_scan(spark.read.parquet(f"{scratch_dir}/narrow"))
    wide = spread_narrow_scan(spark.read.parquet(f"{scratch_dir}/wide"))
    assert "RoundRobinPartitioning" in plan(narrow)
    assert "RoundRobinPartitioning" not in plan(wide)
    assert narrow.count() == wide.count() == 1000


ORDERED_SCAN_JOBS = {"late_arriving_versions", "overlapping_classification_periods", "check_status_history"}


def test_jobs_have_no_row_at_a_time_python(spark):
    from masterbridge.plans import build_jobs, check_jobs, feed_jobs, history

    sf = f"{data_dir()}/sf0.001"
    names = ["stage_securities", "map_strategy", "build_security_mart", "unmapped_class_codes",
             "mart_values_outside_set", "classification_orphans", "upsert_security_master", "approx_column_profile",
             "source_freshness", "current_classifications", "run_verdicts", "category_summary",
             "slowest_checks_per_run", *sorted(ORDERED_SCAN_JOBS)]
    modules = [build_jobs, check_jobs, feed_jobs, history]
    for name in names:
        job = next(getattr(m, name) for m in modules if hasattr(m, name))
        text = plan(job(spark, sf))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
        assert ("MapInPandas" in text) == (name in ORDERED_SCAN_JOBS), name
