"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. When a key is hot (a
placeholder visit can own a tenth of all yard moves, and the design assumes
up to a third), that task does the work of the whole job. ``salted_join``
spreads the heavy side's most frequent keys over ``buckets`` sub-keys and
copies the light side's rows of those keys once per bucket. Other keys are
joined as usual, and the result equals the plain join row for row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most frequent keys, whatever the table's size, are split. A key outside
# them holds at most one row in SPLIT_KEYS, and the key list that is broadcast
# never has more entries than this.
SPLIT_KEYS = 1000
SALT_BUCKETS = 64

_SALT = "_salt"
_HOT = "_hot"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over all of the session's shuffle partitions.

    Groupings and joins whose keys include ``keys`` then need no further shuffle.
    Use it where groups have few rows each: there a count before the shuffle fills
    memory and saves nothing, and adaptive execution would merge partitions by
    their packed size, of which a hash table takes many times as much."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def frequent_keys(df: DataFrame, keys: list[str], n: int = SPLIT_KEYS) -> DataFrame:
    """The ``n`` most frequent non-NULL keys, as one flag column. The count is
    partially aggregated before its shuffle, so a hot key costs nothing extra."""
    counts = df.select(*keys).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.col("_rows").desc(), *keys).limit(n).select(*keys, F.lit(True).alias(_HOT))


def salt(columns: list[str], buckets: int = SALT_BUCKETS) -> Column:
    """A row's bucket, by a hash of ``columns``: rows that differ in any of
    them spread evenly, and a retried task finds the same buckets again."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def salted_join(
    light: DataFrame,
    heavy: DataFrame,
    keys: list[str],
    n: int = SPLIT_KEYS,
    buckets: int = SALT_BUCKETS,
    extra_condition=None,
) -> DataFrame:
    """Inner equi-join of ``light`` and ``heavy`` on ``keys``, splitting the
    ``n`` most frequent keys of ``heavy`` by a hash of its whole rows. Hand in
    columns that tell the rows of a key apart, also when they are not needed
    afterwards.

    ``extra_condition`` is an optional function ``(light, heavy) -> Column``
    added to the join condition (for range conditions such as "later than").
    Join keys appear once in the output, as in ``DataFrame.join(on=keys)``.
    """
    hot = F.broadcast(frequent_keys(heavy, keys, n))
    all_buckets = F.sequence(F.lit(0), F.lit(buckets - 1))
    h = (
        heavy.join(hot, keys, "left")
        .withColumn(_SALT, F.when(F.col(_HOT), salt(heavy.columns, buckets)).otherwise(0))
        .drop(_HOT)
        .alias("_h")
    )
    l = (
        light.join(hot, keys, "left")
        .withColumn(_SALT, F.explode(F.when(F.col(_HOT), all_buckets).otherwise(F.array(F.lit(0)))))
        .drop(_HOT)
        .alias("_l")
    )
    condition = F.lit(True)
    for k in [*keys, _SALT]:
        condition = condition & (F.col(f"_l.{k}") == F.col(f"_h.{k}"))
    if extra_condition is not None:
        condition = condition & extra_condition(l, h)
    return l.join(h, condition).select(
        *[F.col(f"_l.{c}") for c in light.columns],
        *[F.col(f"_h.{c}") for c in heavy.columns if c not in keys],
    )
