"""Operators against plain formulations on small rows built here, with odd
rows: NULL keys, repeated rows, ties and one key holding most rows."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators.dimensions import merge_numbered, number_rows
from quayside.operators.sequence import running_sum, with_next
from quayside.operators.skew import frequent_keys, salt, salted_join
from quayside.plans.common import open_run
from quayside.sources.warehouse import Warehouse


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


@pytest.fixture(scope="module")
def skewed(spark):
    heavy = [(1, f"s{i % 7}", i) for i in range(400)] + [(2, "x", 1), (2, "x", 1), (None, "n", 0), (3, "y", 5)]
    light = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (4, "e")]
    return (
        spark.createDataFrame(light, "K long, L string"),
        spark.createDataFrame(heavy, "K long, S string, V long"),
    )


@pytest.mark.parametrize("n", [0, 1, 1000])
def test_salted_join_equals_plain_join(skewed, n):
    light, heavy = skewed
    plain = light.join(heavy, "K")
    salted = salted_join(light, heavy, ["K"], n=n, buckets=8)
    assert rows(salted.select(*plain.columns)) == rows(plain)


def test_salted_join_with_condition(skewed):
    light, heavy = skewed
    plain = light.join(heavy, "K").filter("V > 100")
    salted = salted_join(light, heavy, ["K"], n=1, buckets=8, extra_condition=lambda l, h: h["V"] > 100)
    assert rows(salted.select(*plain.columns)) == rows(plain)


def test_frequent_key_spreads_over_all_buckets(skewed):
    _, heavy = skewed
    assert [r.K for r in frequent_keys(heavy, ["K"], 1).collect()] == [1]
    sizes = heavy.filter("K = 1").groupBy(salt(heavy.columns, 8)).count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 400 / 4


def test_with_next_equals_lead(spark):
    base = dt.datetime(2021, 1, 1)
    data = [(1, base + dt.timedelta(hours=7 * i), f"s{i % 3}") for i in range(60)]
    data += [(2, base, None), (2, base, "a"), (3, base + dt.timedelta(days=3), "b")]
    df = spark.createDataFrame(data, "K long, TS timestamp_ntz, S string")
    got = with_next(df, ["K"], ["TS", "S"], F.to_date("TS"), ["TS", "S"])
    w = Window.partitionBy("K").orderBy(F.col("TS"), F.col("S").asc_nulls_first())
    want = df.select("K", "TS", "S", F.lead("TS").over(w).alias("NEXT_TS"), F.lead("S").over(w).alias("NEXT_S"))
    assert rows(got.select("K", "TS", "S", "NEXT_TS", "NEXT_S")) == rows(want)


def test_running_sum_equals_window(spark):
    base = dt.datetime(2021, 1, 1)
    data = [(i % 2, base + dt.timedelta(hours=5 * i), i, (i * 7) % 5 - 2) for i in range(80)]
    df = spark.createDataFrame(data, "K long, TS timestamp_ntz, ID long, V long")
    got = running_sum(df, ["K"], ["TS", "ID"], F.to_date("TS"), "V", "CUM")
    w = Window.partitionBy("K").orderBy("TS", "ID").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("CUM", F.sum("V").over(w))
    assert rows(got.select(*want.columns)) == rows(want)


def test_numbering_and_merge(spark):
    df = spark.createDataFrame([("b", None), ("a", "y"), ("a", None), ("a", "y")], "A string, B string").distinct()
    numbered = number_rows(df, ["A", "B"], "ID")
    assert rows(numbered.select("ID", "A", "B")) == [(1, "a", None), (2, "a", "y"), (3, "b", None)]
    incoming = spark.createDataFrame([("a", None), ("c", "z"), ("0", None), ("c", "z")], "A string, B string")
    merged = merge_numbered(numbered, incoming, ["A", "B"], "ID", ["A", "B"])
    assert rows(merged.select("ID", "A", "B")) == [(1, "a", None), (2, "a", "y"), (3, "b", None), (4, "0", None), (5, "c", "z")]


def test_warehouse_failed_write_keeps_old_version(spark):
    wh = open_run(spark, "failed_write")
    wh.publish("t", spark.createDataFrame([(1,), (2,)], "x long"))
    broken = spark.createDataFrame([(1,), (2,), (3,)], "x long").select(
        F.when(F.col("x") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("x")).alias("x")
    )
    with pytest.raises(Exception):
        wh.publish("t", broken)
    fresh = Warehouse(spark.newSession(), wh.schema)
    assert rows(fresh.read("t")) == [(1,), (2,)]
    fresh.publish("t", spark.createDataFrame([(5,)], "x long"))
    assert rows(wh.read("t")) == [(5,)]


def test_warehouse_replaces_partitions(spark):
    wh, schema = open_run(spark, "partitions"), "x long, y int"
    wh.publish("my table", spark.createDataFrame([(1, 1), (2, 2), (3, None)], schema), ("y",))
    before = wh.read("my table")
    assert rows(wh.replace_partitions("my table", spark.createDataFrame([(4, 2), (5, None), (6, 3)], schema))) == [(1, 1), (4, 2), (5, None), (6, 3)]
    assert rows(wh.replace_partitions("my table", spark.createDataFrame([(7, 3)], schema))) == [(1, 1), (4, 2), (5, None), (7, 3)]
    assert rows(before) == [(1, 1), (2, 2), (3, None)]  # a reader keeps what it began with
