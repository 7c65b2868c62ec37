"""Tables that come in other layouts, lack columns, hold bad values or change.

All rows are made up for the test; expected results are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from masterbridge.functions import strict_cast
from masterbridge.functions.casts import conversion_fails
from masterbridge.plans import build_jobs, check_jobs
from masterbridge.plans.master import fold_into_master, merge_batch, read_master
from masterbridge.plans.layers import build_layers
from masterbridge.sources import published_folder, read_published, read_source, table_versions
from masterbridge.sources.schemas import RAW_SCHEMAS
from masterbridge.streaming.feed_stream import stream_feed_load_counts, stream_security_master


def table(spark, name, rows):
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def feed(spark, *versions):
    return table(spark, "securities", [
        {"sec_id": i, "sec_name": name, "asset_cls_code": "EQ", "modify_ts": f"2026-01-{day:02d} 7:00:00", "_loaded_at": f"2026-01-{day:02d} 8:00:00"}
        for i, name, day in versions])


@pytest.fixture()
def folder(spark, scratch_dir):
    """A small source folder, each table a folder of part files."""
    feed(spark, ("SX1", "one", 1), ("SX2", "two", 1), ("SX1", "uno", 2)).repartition(3).write.parquet(f"{scratch_dir}/securities.parquet")
    table(spark, "asset_classes", [{"asset_cls_code": "EQ", "asset_cls_name": "Equity"}]).write.parquet(f"{scratch_dir}/asset_classes.parquet")
    table(spark, "security_classifications", []).write.parquet(f"{scratch_dir}/security_classifications.parquet")
    table(spark, "class_crosswalk", [{"source_asset_class_code": "EQ", "target_asset_class": "Equities", "target_asset_class_code": "EQD", "mapping_priority": "1"}]
          ).write.parquet(f"{scratch_dir}/class_crosswalk.parquet")
    table(spark, "strategy_crosswalk", []).write.parquet(f"{scratch_dir}/strategy_crosswalk.parquet")
    return scratch_dir


def names(master):
    return {(r.sec_id, r.sec_name) for r in master.collect()}


def test_streams_read_a_folder_of_part_files(spark, folder):
    assert names(stream_security_master(spark, folder)) == {("SX1", "uno"), ("SX2", "two")}
    assert sorted(r.rows for r in stream_feed_load_counts(spark, folder).collect()) == [1, 2]


def test_stream_without_a_delivery_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        stream_security_master(spark, scratch_dir)


def test_stream_and_batch_merges_share_a_master(spark, scratch_dir):
    master = f"{scratch_dir}/master"
    merge_batch(feed(spark, ("SX1", "one", 1)), 0, master)
    fold_into_master(feed(spark, ("SX2", "two", 2)), master)
    merge_batch(feed(spark, ("SX3", "three", 3), ("SX2", "old", 1)), 1, master)
    fold_into_master(feed(spark, ("SX1", "uno", 4)), master)
    assert names(read_master(spark, master)) == {("SX1", "uno"), ("SX2", "two"), ("SX3", "three")}


def test_missing_columns_are_reported_and_refused(spark, folder, scratch_dir):
    short = f"{scratch_dir}/short"
    spark.read.parquet(f"{folder}/securities.parquet").drop("cusip_num").write.parquet(f"{short}/securities.parquet")
    spark.read.parquet(f"{folder}/asset_classes.parquet").write.parquet(f"{short}/asset_classes.parquet")
    failed = check_jobs.check_columns_exist(spark, short).where("status = 'fail'").collect()
    assert [(r.table_name, r.column_name) for r in failed] == [("securities", "cusip_num")]
    suite = {r.check_name: r.status for r in check_jobs.suite_raw_securities(spark, short).collect()}
    assert suite["cusip_num present"] == "fail" and suite["sec_id present"] == "pass"
    with pytest.raises(ValueError, match="cusip_num"):
        read_source(spark, "securities", short)


def test_edited_crosswalk_leads_to_a_new_build(spark, folder):
    def classes():
        return {(r[0], r[1]) for r in build_jobs.target_class_distribution(spark, folder).select("asset_class_code", "securities").collect()}

    assert classes() == {("EQD", 3)}
    table(spark, "class_crosswalk", [{"source_asset_class_code": "EQ", "target_asset_class": "Funds", "target_asset_class_code": "FND", "mapping_priority": "1"}]
          ).write.mode("overwrite").parquet(f"{folder}/class_crosswalk.parquet")
    assert classes() == {("FND", 3)}


def test_bad_security_date_does_not_stop_the_class_map(spark, folder):
    bad = spark.read.parquet(f"{folder}/securities.parquet").withColumn("maturity_dt", F.lit("2030-05-06 junk")).collect()
    spark.createDataFrame(bad, RAW_SCHEMAS["securities"]).write.mode("overwrite").parquet(f"{folder}/securities.parquet")
    assert [r.mapping_method for r in build_jobs.map_asset_class(spark, folder).collect()] == ["DIRECT"]


@pytest.mark.parametrize(("value", "kind", "fails"), [
    ("2030-05-06", "date", False), ("2030-05-06 junk", "date", True), ("2024", "date", True), ("2024-05", "date", True),
    ("2026-01-05 7:03:09", "timestamp_ntz", False), ("2026-01-05 07:03:09+05:00", "timestamp_ntz", True), ("2026", "timestamp_ntz", True)])
def test_dates_and_times_convert_as_a_whole(spark, value, kind, fails):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(conversion_fails("v", kind)).first()[0] is fails
    if fails:
        with pytest.raises(Exception, match="cannot convert"):
            df.select(strict_cast("v", kind)).collect()


def test_text_result_of_a_custom_check_is_an_error(spark, folder):
    assert check_jobs.custom_sql_check(spark, folder, "SELECT 'none'").first()["status"] == "error"


def test_refresh_follows_a_changed_class_tree(spark, folder):
    """A class delivered later is staged anew before the refresh, and later checks see it."""
    build_jobs.stage_securities(spark, folder)
    build_jobs.stage_asset_classes(spark, folder)
    table(spark, "asset_classes", [{"asset_cls_code": "EQ", "asset_cls_name": "Equity", "hierarchy_level": "7"},
                                   {"asset_cls_code": "BD", "asset_cls_name": "Bond", "hierarchy_level": "1"}]
          ).write.mode("overwrite").parquet(f"{folder}/asset_classes.parquet")
    build_jobs.refresh_after_crosswalk_edit(spark, folder)
    assert [tuple(r) for r in build_jobs.hierarchy_level_mismatch(spark, folder).collect()] == [("EQ", 7, 1)]
    assert build_layers(spark, folder).class_map.count() == 2


def test_published_mart_is_found_by_name_and_survives_a_failed_build(spark, folder):
    build_jobs.build_security_mart(spark, folder)
    path = f"{published_folder(spark, folder)}/mart"
    assert read_published(spark.newSession(), path).count() == 3
    feed(spark, ("SX9", "nine", 1)).withColumn("price_amt", F.lit("no number")).write.mode("overwrite").parquet(f"{folder}/securities.parquet")
    with pytest.raises(Exception, match="cannot convert"):
        build_jobs.build_security_mart(spark, folder)
    assert read_published(spark, path).count() == 3
    feed(spark, ("SX9", "nine", 1)).write.mode("overwrite").parquet(f"{folder}/securities.parquet")
    build_jobs.build_security_mart(spark, folder)
    assert [r.SECURITY_ID for r in read_published(spark, path).collect()] == ["SX9"]
    assert len(table_versions(spark, path)) == 2
    with pytest.raises(FileNotFoundError):
        read_published(spark, f"{path}/none")
