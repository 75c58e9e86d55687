"""As-of joins: for each moment the next record of the same key.

Moments and records are merged into one ordered sequence and read backwards
once, so a moment is never paired with more than the record it gets. Keys are
ordered within buckets of time; what lies in later buckets comes from a table
with one row for each key and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_after(moments: DataFrame, records: DataFrame, by: str, time: str, value: str, bucket: Column) -> DataFrame:
    """``moments`` (``by``, ``time``) with the ``value`` of the key's earliest
    record strictly after ``time``; of records at the same time, the smallest
    value. Moments without a later record drop out, and so do records without a
    time or value.

    Both inputs have columns ``by`` and ``time``. ``bucket`` is an expression
    over ``time`` that never falls as time goes on, such as its day.
    """
    found = F.struct(F.col(time).alias("at"), F.col(value).alias("value"))
    kept = records.dropna(subset=[by, time, value]).select(by, time, value, found.alias("_found"))
    sequence = kept.unionByName(moments.dropna(subset=[by, time]).select(by, time), allowMissingColumns=True).withColumn("_bucket", bucket)

    # Backwards in time. A moment comes before the records of its own time, which are not after it.
    backwards = Window.partitionBy(by, "_bucket").orderBy(F.desc(time), F.desc_nulls_first(value))
    sequence = sequence.withColumn("_next", F.last("_found", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))

    earliest = sequence.groupBy(by, "_bucket").agg(F.min("_found").alias("_earliest"))
    later = Window.partitionBy(by).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carried = earliest.select(by, "_bucket", F.last("_earliest", ignorenulls=True).over(later).alias("_later"))

    at_moments = sequence.filter(F.col("_found").isNull()).join(carried, [by, "_bucket"])
    return at_moments.withColumn("_next", F.coalesce("_next", "_later")).filter("_next IS NOT NULL").select(
        by, time, F.col("_next.value").alias(value)
    )
