"""Feed extracts: exact text, NULL versus empty, CRLF, quotes and line breaks."""

from masterbridge.sources import read_crosswalk_csv, read_csv_feed
from masterbridge.sources.schemas import CLASS_CROSSWALK_TYPES

import pytest


def write(path, text):
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8"))


def test_extract_keeps_text_exactly(spark, scratch_dir):
    # Made-up extract rows for the test.
    text = ('sec_id,cusip_num,sec_desc,ticker_sym\r\n'
            'SX001,001234567,"Bond, 5% ""senior""",\r\n'
            'SX002,1.23456E+07,"",\tAB \r\n'
            'SX003, 0099 ,"two\nlines",Ñu\r\n')
    write(f"{scratch_dir}/feed.csv", text)
    df = read_csv_feed(spark, f"{scratch_dir}/feed.csv")
    assert df.columns == ["sec_id", "cusip_num", "sec_desc", "ticker_sym"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 4
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("SX001", "001234567", 'Bond, 5% "senior"', None),
                   ("SX002", "1.23456E+07", "", "\tAB "),
                   ("SX003", " 0099 ", "two\nlines", "Ñu")]


def test_crosswalk_csv_declared_types(spark, scratch_dir):
    # Made-up crosswalk rows for the test.
    write(f"{scratch_dir}/cw.csv", "source_asset_class_code,source_asset_class_desc,target_asset_class,"
          "target_asset_class_code,mapping_priority\r\neq ,Equity,Equity,EQD,1\r\nFX,Fixed,,FIG,\r\n")
    rows = sorted(tuple(r) for r in read_crosswalk_csv(spark, f"{scratch_dir}/cw.csv", CLASS_CROSSWALK_TYPES).collect())
    assert rows == [("FX", "Fixed", None, "FIG", None), ("eq ", "Equity", "Equity", "EQD", 1)]


def test_crosswalk_with_bad_priority_fails(spark, scratch_dir):
    write(f"{scratch_dir}/bad.csv", "source_asset_class_code,source_asset_class_desc,target_asset_class,"
          "target_asset_class_code,mapping_priority\r\nEQ,Equity,Equity,EQD,first\r\n")
    with pytest.raises(Exception):
        read_crosswalk_csv(spark, f"{scratch_dir}/bad.csv", CLASS_CROSSWALK_TYPES).collect()


def test_build_from_extracts_equals_parquet_build(spark, scratch_dir):
    from collections import Counter

    from conftest import data_dir
    from masterbridge.plans.mart import build_all
    from masterbridge.sources import read_extract_source, read_source

    sf = f"{data_dir()}/sf0.001"
    extracts = f"{scratch_dir}/extracts"
    for name in ["securities", "asset_classes", "class_crosswalk", "strategy_crosswalk"]:
        (read_source(spark, name, sf).write.option("header", True).option("lineSep", "\r\n")
         .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{extracts}/{name}"))
    from_csv = build_all(spark, extracts, f"{scratch_dir}/a", read=read_extract_source)["mart"]
    from_parquet = build_all(spark, sf, f"{scratch_dir}/b")["mart"]
    assert Counter(tuple(r) for r in from_csv.collect()) == Counter(tuple(r) for r in from_parquet.collect())


def test_build_fails_on_a_bad_unemitted_timestamp(spark, scratch_dir):
    from conftest import data_dir
    from pyspark.sql import functions as F

    from masterbridge.plans.mart import build_all
    from masterbridge.sources import read_source

    sf = f"{data_dir()}/sf0.001"
    # A made-up corrupted timestamp in an otherwise real feed copy.
    for name in ["asset_classes", "class_crosswalk", "strategy_crosswalk"]:
        read_source(spark, name, sf).write.parquet(f"{scratch_dir}/src/{name}.parquet")
    feed = read_source(spark, "securities", sf)
    bad = feed.withColumn("create_ts", F.when(F.monotonically_increasing_id() == 0, F.lit("not a time"))
                          .otherwise(F.col("create_ts")))
    bad.write.parquet(f"{scratch_dir}/src/securities.parquet")
    with pytest.raises(Exception, match="cannot convert"):
        build_all(spark, f"{scratch_dir}/src", f"{scratch_dir}/out")
