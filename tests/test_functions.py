"""Column expressions on small made-up rows, odd values included."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from masterbridge.functions import (
    SECURITY_TYPE_DEFAULT,
    SECURITY_TYPE_GROUPS,
    boolean_flag,
    clean_text,
    encode_status,
    extend_path,
    like_any,
    normalize_code,
    recode,
    strict_cast,
    text_with_fallback,
    tristate_flag,
)


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_normalize_code_strips_space_separators_only(spark):
    rows = [(" usd ",), (" eur ",), ("\tgbp\t",), ("   ",), (None,), ("a b",)]
    got = one(spark, rows, "c string", normalize_code("c"))
    assert got == ["USD", "EUR", "\tGBP\t", "", None, "A B"]


def test_clean_text_keeps_case_and_inner_spaces(spark):
    got = one(spark, [("  Ærø  Bakke ",), ("x \n",)], "c string", clean_text("c"))
    assert got == ["Ærø  Bakke", "x \n"]


def test_text_with_fallback_only_on_null(spark):
    rows = [(None, " Name "), ("", "Name"), ("  ", "Name"), (" d ", "Name")]
    got = one(spark, rows, "d string, n string", text_with_fallback("d", "n"))
    assert got == ["Name", "", "", "d"]


def test_tristate_and_boolean_flags(spark):
    rows = [("A",), (" a ",), ("i",), ("x",), ("Active",), ("",), (None,)]
    assert one(spark, rows, "c string", tristate_flag("c", "A", "I")) == [True, True, False, None, None, None, None]
    rows = [("Y",), ("y",), ("YES",), ("N",), (None,)]
    assert one(spark, rows, "c string", boolean_flag("c", "Y")) == [True, True, False, False, False]


def test_encode_status(spark):
    got = one(spark, [(True,), (False,), (None,)], "b boolean", encode_status("b"))
    assert got == ["A", "I", "U"]


def test_recode_security_types(spark):
    rows = [("EQ",), ("STK",), ("BOND",), ("MM",), ("PFD",), ("ETF",), ("",), (None,), ("eq",)]
    got = one(spark, rows, "c string", recode("c", SECURITY_TYPE_GROUPS, SECURITY_TYPE_DEFAULT))
    assert got == ["EQUITY", "EQUITY", "FIXED_INCOME", "CASH_EQUIV", "PREFERRED", "OTHER", "OTHER", "OTHER", "OTHER"]


def test_extend_path_is_null_when_a_name_is_null(spark):
    rows = [("A", "B"), (None, "B"), ("A", None)]
    assert one(spark, rows, "p string, n string", extend_path("p", "n")) == ["A > B", None, None]


def test_like_any_underscore_is_a_wildcard(spark):
    rows = [("EQUITY",), ("EQXDOM",), ("CASH_EQUIV",), ("bond",), (None,)]
    got = one(spark, rows, "c string", like_any("c", ["EQ_DOM", "BOND"]))
    assert got == [False, True, False, False, False]
    assert one(spark, rows, "c string", like_any("c", ["EQ"])) == [True, True, True, False, False]


def test_strict_cast_rounds_half_up_and_keeps_null(spark):
    rows = [("1.2345675",), ("2",), (None,)]
    got = one(spark, rows, "c string", strict_cast("c", "decimal(10,6)"))
    assert got == [Decimal("1.234568"), Decimal("2.000000"), None]


def test_strict_cast_parses_one_digit_hours(spark):
    got = one(spark, [("2026-01-05 7:03:09",)], "c string", strict_cast("c", "timestamp_ntz"))
    assert got[0].hour == 7


@pytest.mark.parametrize("value,type_name", [("12345.5", "decimal(10,6)"), ("2026-13-01", "date"),
                                             ("2.5", "int"), ("soon", "timestamp_ntz")])
def test_strict_cast_fails_the_job(spark, value, type_name):
    df = spark.createDataFrame([(value,)], "c string").select(strict_cast("c", type_name).alias("v"))
    with pytest.raises(Exception):
        df.collect()


def test_strict_cast_fails_even_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("x",)], "c string").select(strict_cast("c", "date").alias("v"))
        with pytest.raises(Exception):
            df.collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(" a ",)], "c string").select(normalize_code("c"), F.col("c"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
