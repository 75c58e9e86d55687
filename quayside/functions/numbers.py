"""Numeric parsing and width expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str, spark_type: str = "int") -> Column:
    """Parse decimal text as an integer, truncating toward zero
    (``'20.0'`` -> 20, ``'-20.7'`` -> -20). NULL when the text is not a
    number or does not fit the type."""
    as_decimal = _col(c).try_cast("decimal(38,10)")
    return as_decimal.try_cast(spark_type)


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Parse decimal text, rounding half up to ``scale``. NULL when the text
    is not a number or does not fit ``decimal(precision, scale)``."""
    as_decimal = _col(c).try_cast("decimal(38,18)")
    return F.round(as_decimal, scale).try_cast(f"decimal({precision},{scale})")


def digit_count(c: Column | str) -> Column:
    """Digits in the integer part of a number's absolute value; 0 has 1."""
    return F.length(F.abs(_col(c).cast("decimal(38,0)")).cast("string"))
