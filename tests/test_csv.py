"""CSV files that hold any text come back unchanged, whole or split."""

import pytest

from quayside.sources import csv
from tests.helpers import spark_bag

PLAIN = [" both sides ", "", None, 'say "so"', '"', '""', "a,b", "back\\slash", 'end\\"', "#x", "é 日本", "NULL", "\t"]


@pytest.mark.parametrize("texts,spanning", [(PLAIN, False), ([*PLAIN, "two\nlines"], True), ([*PLAIN, 'a\r\n"b"\n\nc', "old\rmac"], True)])
def test_round_trip(spark, tmp_path, texts, spanning):
    rows = [(i, text, text) for i, text in enumerate(texts * 20)]
    df, path = spark.createDataFrame(rows, "i long, a string, b string").repartition(3), f"{tmp_path}/with space"
    csv.write_csv(df, path)
    whole, broken = csv.broken_values(spark, path)
    assert len(whole) + len(broken) == 3 and bool(broken) == spanning
    assert spark_bag(csv.read_csv(spark, path, df.schema)) == spark_bag(df)


def test_files_of_both_kinds_and_none(spark, tmp_path):
    plain, path = spark.createDataFrame([(i, "x" * 50) for i in range(2000)], "i long, a string"), f"{tmp_path}/mixed"
    csv.write_csv(plain.coalesce(1), path)
    csv.write_csv(spark.createDataFrame([(-1, "x\ny")], plain.schema), path, mode="append")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        got = csv.read_csv(spark, path, plain.schema)
        assert got.count() == 2001 and got.rdd.getNumPartitions() > 4  # the plain file is split
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    csv.write_csv(plain.limit(0), f"{tmp_path}/none")
    assert csv.read_csv(spark, f"{tmp_path}/none", plain.schema).count() == 0
