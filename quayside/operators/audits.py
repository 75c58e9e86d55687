"""Integrity checks, returning the violating rows rather than raising.

Parquet tables carry no constraints, so primary keys, foreign keys and
column widths are verified by these jobs before a table is published.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quayside.functions.numbers import digit_count


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "ROWS") -> DataFrame:
    """Key values that break a primary key: NULL in any key column, or held
    by two or more rows. One row per offending key with its row count."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return counted.filter((F.col(count_name) > 1) | any_null)


def missing_parents(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Child rows with non-NULL keys that have no parent row."""
    return child.dropna(subset=keys).join(parent.select(*keys).distinct(), keys, "left_anti")


def width_measures(text_widths: dict[str, int], number_digits: dict[str, int]) -> list[Column]:
    """For each column one aggregate, named like it: the declared width ALLOWED,
    ROWS_TOO_WIDE and MAX_WIDTH. They can be observed while the rows are written.

    A text value's width is its length after trailing blanks are removed; a
    number's is the digit count of its absolute value."""
    widths = [(c, n, F.char_length(F.rtrim(F.col(c)))) for c, n in text_widths.items()]
    widths += [(c, n, digit_count(F.col(c))) for c, n in number_digits.items()]
    return [
        F.struct(
            F.lit(n).alias("ALLOWED"), F.count_if(width > F.lit(n)).cast("bigint").alias("ROWS_TOO_WIDE"),
            F.max(width).cast("int").alias("MAX_WIDTH"),
        ).alias(c)
        for c, n, width in widths
    ]


def observed(observation: Observation) -> dict:
    """What was measured while rows were written. Spark leaves the measuring out
    of plans that it finds to have no rows; the result is then empty."""
    try:
        return dict(observation.get)
    except Py4JJavaError:
        return {}


def too_wide(
    df: DataFrame,
    table: str,
    text_widths: dict[str, int],
    number_digits: dict[str, int],
) -> DataFrame:
    """Columns holding values wider than declared, in one pass over ``df``.
    Output: TABLE_NAME, COLUMN_NAME, ALLOWED, ROWS_TOO_WIDE, MAX_WIDTH for each
    column with at least one value too wide."""
    columns = [*text_widths, *number_digits]
    summary = df.agg(*width_measures(text_widths, number_digits))
    measures = ("ALLOWED", "ROWS_TOO_WIDE", "MAX_WIDTH")
    rows = F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), *[F.col(c)[m].alias(m) for m in measures]) for c in columns])
    return (
        summary.select(F.explode(rows).alias("r"))
        .select(F.lit(table).alias("TABLE_NAME"), "r.*")
        .filter(F.col("ROWS_TOO_WIDE") > 0)
    )
