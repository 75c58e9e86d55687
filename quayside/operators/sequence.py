"""Ordered operations within a group that do not need the whole group in
one task.

A window partitioned by a container key sends all of that key's rows to one
task, which fails when one key owns a large share of the data. These
operators partition by (group, bucket) instead, where the bucket is a coarse
ordering value such as the calendar day, and carry what crosses a bucket
boundary through a small per-bucket table that has at most one row per
group and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def with_next(
    df: DataFrame,
    by: list[str],
    order: list[str],
    bucket: Column,
    carry: list[str],
    prefix: str = "NEXT_",
) -> DataFrame:
    """Add ``NEXT_<c>`` for each ``c`` in ``carry``: the value of the next
    row of the same ``by`` group in ascending ``order`` (NULLs first), or
    NULL for the last row.

    ``order`` must be unique within a group, and ``bucket`` must be a
    monotone coarsening of it (rows of a later bucket come later).
    """
    fields = order + [c for c in carry if c not in order]
    staged = df.withColumn(_B, bucket)
    in_bucket = Window.partitionBy(*by, _B).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    nxt = F.lead(F.struct(*[F.col(c) for c in carry])).over(in_bucket)
    staged = staged.withColumn("_next", nxt)

    # First row of each bucket; min over a struct orders field by field
    # with NULL first, matching the ascending order above.
    firsts = staged.groupBy(*by, _B).agg(F.min(F.struct(*[F.col(c) for c in fields])).alias("_first"))
    across = Window.partitionBy(*by).orderBy(F.col(_B))
    following = firsts.select(
        *by, _B, F.lead(F.col("_first")).over(across).alias("_following")
    )
    joined = staged.join(following, by + [_B], "left")
    out = joined
    for c in carry:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_next").isNotNull(), F.col(f"_next.{c}")).otherwise(
                F.col(f"_following.{c}")
            ),
        )
    return out.drop(_B, "_next", "_following")


def running_sum(
    df: DataFrame,
    by: list[str],
    order: list[str],
    bucket: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``by``
    group up to and including this row, in ascending ``order`` (NULLs
    first). ``order`` must be unique within a group and ``bucket`` a monotone
    coarsening of it."""
    staged = df.withColumn(_B, bucket)
    in_bucket = (
        Window.partitionBy(*by, _B)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    staged = staged.withColumn("_local", F.sum(F.col(value)).over(in_bucket))
    totals = staged.groupBy(*by, _B).agg(F.sum(F.col(value)).alias("_total"))
    before = (
        Window.partitionBy(*by).orderBy(F.col(_B)).rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = totals.select(*by, _B, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_carry"))
    out = staged.join(carried, by + [_B], "left")
    return out.withColumn(name, F.col("_carry") + F.col("_local")).drop(_B, "_local", "_carry")


def with_greatest_before(
    df: DataFrame,
    by: list[str],
    order: list[str],
    bucket: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the earlier rows of the same
    ``by`` group, or NULL for the first row. ``order`` must be unique within a
    group and ``bucket`` a monotone coarsening of it."""
    staged = df.withColumns({_B: bucket, "_value": value})
    in_bucket = (
        Window.partitionBy(*by, _B)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    staged = staged.withColumn("_local", F.max("_value").over(in_bucket))
    greatest = staged.groupBy(*by, _B).agg(F.max("_value").alias("_greatest"))
    before = Window.partitionBy(*by).orderBy(F.col(_B)).rowsBetween(Window.unboundedPreceding, -1)
    carried = greatest.select(*by, _B, F.max("_greatest").over(before).alias("_carry"))
    out = staged.join(carried, by + [_B], "left")
    return out.withColumn(name, F.greatest("_local", "_carry")).drop(_B, "_value", "_local", "_carry")
