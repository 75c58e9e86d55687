"""Scalar expressions against hand-worked cases."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.functions.numbers import digit_count, parse_decimal, parse_integer
from quayside.functions.text import clean_workbook_text, strip_ws
from quayside.functions.time import (
    cut_to_seconds,
    elapsed_seconds,
    hour_boundaries,
    parse_timestamp,
    repair_out_of_range,
)
from quayside.plans.dictionary import SPARK_TYPES, spark_type, sql_type, text_width


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


def test_clean_workbook_text(spark):
    assert one(spark, clean_workbook_text, 'a_x000D_\n"b"') == "a\r\nb"
    assert one(spark, clean_workbook_text, "a\r\nb") == "a\r\r\nb"


def test_strip_all_white_space(spark):
    assert one(spark, strip_ws, "\tx \n") == "x"
    assert one(spark, strip_ws, None) is None


def test_timestamp_repair_and_parse(spark):
    parse = lambda c: repair_out_of_range(parse_timestamp(c))
    assert one(spark, parse, "9999-12-31 00:00:00") == dt.datetime(1900, 12, 31, 23, 0)
    assert one(spark, parse, "03/04/2021 10:22") == dt.datetime(2021, 3, 4, 10, 22)
    assert one(spark, parse, "junk") is None


def test_hour_boundaries_and_elapsed_seconds(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2021, 1, 5, 10, 0, 0), dt.datetime(2021, 1, 5, 10, 59, 59)),
            (dt.datetime(2021, 1, 5, 11, 1), dt.datetime(2021, 1, 5, 10, 59)),
            (dt.datetime(2021, 1, 5, 10, 59), dt.datetime(2021, 1, 5, 11, 1)),
            (dt.datetime(2021, 1, 5, 10, 0, 0, 900000), dt.datetime(2021, 1, 5, 10, 0, 2, 100000)),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(hour_boundaries("a", "b").alias("h"), elapsed_seconds("a", "b").alias("s")).collect()
    assert [r.h for r in rows] == [0, -1, 1, 0]
    assert rows[3].s == 1


def test_cut_to_seconds(spark):
    got = one(spark, cut_to_seconds, dt.datetime(2021, 1, 1, 1, 2, 3, 456789), "v timestamp_ntz")
    assert got == dt.datetime(2021, 1, 1, 1, 2, 3)


def test_numbers(spark):
    assert one(spark, parse_integer, "20.0") == 20
    assert one(spark, parse_integer, "-20.7") == -20
    assert one(spark, parse_integer, "TBA") is None
    assert float(one(spark, lambda c: parse_decimal(c, 10, 2), "1.005")) == 1.01
    assert one(spark, digit_count, -12345, "v bigint") == 5
    assert one(spark, digit_count, 0, "v bigint") == 1


def test_declared_type_translation(spark):
    cases = {
        "NUMBER (10, 2)": ("numeric(10,2)", "decimal(10,2)", None),
        "NUMBER(9)": ("int", "int", None),
        "NUMBER(12)": ("number(12)", "decimal(12,0)", None),
        "NUMBER": ("number", "decimal(38,10)", None),
        "DATE": ("datetime", "timestamp_ntz", None),
        "VARCHAR2(20)": ("varchar(20)", "string", 20),
        "VARCHAR2 (20 Byte)": ("varchar(20 )", "string", 20),
        "CHAR(1 BYTE)": ("char(1 )", "string", 1),
        "BLOB": ("blob", None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    rows = df.select("v", sql_type(F.col("v")).alias("s")).select(
        "v", "s", spark_type(F.col("s")).alias("t"), text_width(F.col("s")).alias("w")
    ).collect()
    assert {r.v: (r.s, r.t, r.w) for r in rows} == cases


def test_callers_add_type_rules(spark):
    df = spark.createDataFrame([("clob",), ("raw(16)",), ("number(5)",), ("blob",)], "v string")
    rules = [*SPARK_TYPES, ("clob", "string"), (r"raw\([0-9]+\)", "binary")]
    assert [r[0] for r in df.select(spark_type(F.col("v"), rules)).collect()] == ["string", "binary", "decimal(5,0)", None]
