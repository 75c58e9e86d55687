"""Dimension building: deterministic surrogate ids and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import new_run_folder


def number_rows(df: DataFrame, order: list[str], name: str, start: int = 1) -> DataFrame:
    """Number distinct rows ``start, start+1, ...`` in ascending ``order``
    (text by code point, NULL first).

    The numbering is one ordered pass, which Spark runs in a single task:
    use it for dimension tables whose size is bounded by the business (a
    yard layout), not by the fact data.
    """
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("bigint"))


def merge_numbered(
    current: DataFrame,
    incoming: DataFrame,
    natural_key: list[str],
    id_col: str,
    order: list[str],
) -> DataFrame:
    """Merge ``incoming`` rows into a numbered dimension: rows already present
    (NULL-safe equality on the natural key) keep their id; new distinct rows
    are numbered after the current maximum, in ``order``."""
    fresh = incoming.select(*natural_key).distinct()
    cond = None
    for k in natural_key:
        c = fresh[k].eqNullSafe(current[k])
        cond = c if cond is None else (cond & c)
    new_rows = fresh.join(current, cond, "left_anti")
    top = current.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    appended = number_rows(new_rows, order, id_col, start=int(top) + 1).select(id_col, *natural_key)
    return current.select(id_col, *natural_key).unionByName(appended)


def twelve_months(years: DataFrame, year_col: str = "YEAR") -> DataFrame:
    """Twelve calendar months for every year in ``years``: DATE_ID
    (``yyyyMM``), YEAR, MONTH. Years between listed years are not filled."""
    months = years.select(F.col(year_col).cast("int").alias("YEAR")).distinct().dropna()
    months = months.withColumn("MONTH", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return months.select(
        F.concat(F.lpad(F.col("YEAR").cast("string"), 4, "0"), F.lpad(F.col("MONTH").cast("string"), 2, "0")).alias("DATE_ID"),
        F.col("YEAR").cast("int").alias("YEAR"),
        F.col("MONTH").cast("int").alias("MONTH"),
    )


def number_many_rows(df: DataFrame, order: list[str], name: str, start: int = 1) -> DataFrame:
    """Like :func:`number_rows`, for any number of distinct rows: they are
    written in ranges of ``order``, counted by range, and each range is numbered
    by a task of its own from where the ranges before it end."""
    spark = df.sparkSession
    ascending = [F.col(c).asc_nulls_first() for c in order]
    path = f"{new_run_folder(spark, 'numbering')}/ranges"
    df.repartitionByRange(*ascending).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    offsets = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*ascending))
    numbered = ranges.join(F.broadcast(offsets), "_range").withColumn(name, (place + F.col("_before") + F.lit(start - 1)).cast("bigint"))
    return numbered.select(*df.columns, name)
