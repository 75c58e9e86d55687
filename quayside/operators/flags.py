"""Membership lists as flags, computed with one shuffle for all lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def membership_flags(lists: dict[str, DataFrame], key: str = "ITEM_KEY") -> DataFrame:
    """One row per key found in any list, with an int 0/1 column per list.

    The lists are tagged and unioned, then reduced by one grouped
    aggregation, instead of one semi-join per list.
    """
    names = list(lists)
    tagged = None
    for i, name in enumerate(names):
        part = lists[name].select(F.col(key), F.lit(i).alias("_list"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy(key).agg(
        *[F.max(F.when(F.col("_list") == i, 1).otherwise(0)).alias(name) for i, name in enumerate(names)]
    )


def attach_flags(df: DataFrame, flags: DataFrame, names: list[str], key: str = "ITEM_KEY") -> DataFrame:
    """Left-join flags to ``df``; keys in no list get 0, never NULL."""
    joined = df.join(flags, key, "left")
    return joined.select(
        *[c for c in df.columns],
        *[F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n) for n in names],
    )
