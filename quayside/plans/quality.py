"""Data-quality reports on the raw extracts: column profiles, values too
wide for the staging tables, and child keys without a container visit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayside.functions.text import WHITESPACE
from quayside.operators.audits import too_wide
from quayside.operators.skew import spread
from quayside.plans.common import read_terminal
from quayside.schemas import NUMBER_DIGITS, TEXT_WIDTHS
from quayside.sources.terminal import Terminal

CHILD_TABLES = ("pregate_transact", "item_location", "item_reefer", "item_oog", "item_dangerous")

_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"


def padded(c) -> F.Column:
    """True for text that begins or ends with white space."""
    return F.col(c).rlike(f"^{_WS_CLASS}|{_WS_CLASS}$")


def profile_column(name: str, df: DataFrame, column: str) -> DataFrame:
    """ROWS, NULLS, DISTINCT_VALUES (exact, non-NULL) and PADDED (text with
    leading or trailing white space) of one column. Its values are counted
    first, so only distinct ones are shuffled and the scan reads nothing else."""
    values = df.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    stray = padded("_value") if isinstance(df.schema[column].dataType, StringType) else F.lit(False)

    def rows_where(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("bigint")

    return values.agg(
        rows_where(F.lit(True)).alias("ROWS"), rows_where(F.col("_value").isNull()).alias("NULLS"),
        F.count("_value").alias("DISTINCT_VALUES"), rows_where(stray).alias("PADDED"),
    ).select(F.lit(name).alias("TABLE_NAME"), F.lit(column).alias("COLUMN_NAME"), "*")


def repeated_rows(df: DataFrame) -> DataFrame:
    """One row: how many more rows than distinct rows ``df`` has (NULL without rows)."""
    return spread(df, *df.columns).groupBy(*df.columns).count().agg(F.sum(F.col("count") - 1))


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``, with the table's DUPLICATE_ROWS."""
    repeats = repeated_rows(df).first()[0] or 0
    columns = reduce(DataFrame.unionByName, [profile_column(name, df, c) for c in df.columns])
    return columns.withColumn("DUPLICATE_ROWS", F.lit(repeats).cast("bigint"))


def profile(t: Terminal) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(name, df) for name, df in t.frames().items()])


def width_violations(t: Terminal) -> DataFrame:
    frames = t.frames()
    parts = [
        too_wide(frames[name], name, TEXT_WIDTHS.get(name, {}), NUMBER_DIGITS.get(name, {}))
        for name in frames
        if TEXT_WIDTHS.get(name) or NUMBER_DIGITS.get(name)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(t: Terminal) -> DataFrame:
    """Distinct non-NULL child keys with no item row, with the child's row
    count for that key. Child rows are counted per key before the anti-join."""
    frames = t.frames()
    parents = t.item.select("ITEM_KEY").distinct()
    parts = []
    for name in CHILD_TABLES:
        counts = frames[name].filter(F.col("ITEM_KEY").isNotNull()).groupBy("ITEM_KEY").agg(
            F.count(F.lit(1)).alias("ROWS")
        )
        parts.append(counts.join(parents, "ITEM_KEY", "left_anti").select(F.lit(name).alias("TABLE_NAME"), "ITEM_KEY", "ROWS"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    return profile(read_terminal(spark, source))


def column_width_audit(spark: SparkSession, source: str) -> DataFrame:
    return width_violations(read_terminal(spark, source))


def orphan_key_audit(spark: SparkSession, source: str) -> DataFrame:
    return orphan_keys(read_terminal(spark, source))


# -- DuckDB statements ---------------------------------------------------------

ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS TABLE_NAME, ITEM_KEY, CAST(count(*) AS BIGINT) AS ROWS FROM {t} "
    f"WHERE ITEM_KEY IS NOT NULL AND ITEM_KEY NOT IN (SELECT ITEM_KEY FROM item WHERE ITEM_KEY IS NOT NULL) "
    f"GROUP BY ITEM_KEY"
    for t in CHILD_TABLES
)


def _width_sql() -> str:
    parts = []
    for table in ("item", "pregate_transact", "item_location", "item_reefer", "item_oog", "item_dangerous", "yard_area"):
        for col, n in TEXT_WIDTHS.get(table, {}).items():
            w = f"length(rtrim({col}))"
            parts.append(
                f"SELECT '{table}' AS TABLE_NAME, '{col}' AS COLUMN_NAME, {n} AS ALLOWED, "
                f"CAST(count(*) FILTER (WHERE {w} > {n}) AS BIGINT) AS ROWS_TOO_WIDE, CAST(max({w}) AS INTEGER) AS MAX_WIDTH FROM {table}"
            )
        for col, n in NUMBER_DIGITS.get(table, {}).items():
            w = f"length(CAST(abs({col}) AS VARCHAR))"
            parts.append(
                f"SELECT '{table}', '{col}', {n}, CAST(count(*) FILTER (WHERE {w} > {n}) AS BIGINT), "
                f"CAST(max({w}) AS INTEGER) FROM {table}"
            )
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE ROWS_TOO_WIDE > 0"


COLUMN_WIDTHS_SQL = _width_sql()
