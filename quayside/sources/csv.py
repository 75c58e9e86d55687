"""Headed CSV files that round-trip every value.

Spark's CSV writer trims blanks by default and its reader guesses types; both
are switched off here. Timestamps are written with microseconds, and empty
strings are quoted so that they stay distinct from NULL.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_NULL_MARK = "\u0001"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV files below ``path``."""
    df.write.mode(mode).options(**_COMMON).option("quoteAll", "false").csv(path)


def broken_values(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The files of ``path`` whose quoted values stay on one line, and those
    where a value spans lines. Such a value leaves an odd number of quotes on
    the line where it begins, so lines can be looked at in any order and a file
    by many tasks."""
    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    odd = lines.filter(quotes % 2 == 1).select(F.input_file_name().alias("file")).distinct().collect()
    broken = {unquote(r.file) for r in odd}
    files = sorted(unquote(file) for file in lines.inputFiles())
    return [f for f in files if f not in broken], [f for f in files if f in broken]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV files with a fixed schema (no type guessing). Files are
    split over tasks, but for those where a quoted value spans lines: each of
    them is read by one task."""
    options = dict(_COMMON)
    # An unquoted empty field is NULL and a quoted one the empty string:
    # the parser reports the former as nullValue, so give it a marker that
    # no quoted value equals.
    options["nullValue"] = _NULL_MARK
    options["emptyValue"] = ""
    reader = spark.read.options(**options).option("mode", "FAILFAST").option("enforceSchema", "false").schema(schema)
    whole, broken = broken_values(spark, path)
    parts = [reader.option("multiLine", multiline).csv(files) for files, multiline in ((whole, False), (broken, True)) if files]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema)) if len(parts) != 1 else parts[0]
