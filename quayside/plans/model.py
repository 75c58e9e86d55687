"""Dwell-time model: predicts yard dwell hours of a visit from attributes
known at arrival.

The model is a hierarchy of segment medians of log(1 + hours): the median
minimises absolute error in log space. From all visits down to the finest
segment (arrival mode, full/empty, ISO group, cargo classes, length), each
level's median is blended with the estimate of the level above, weighted by
the segment's training visits, so a small segment stays near its parent.
Fitting is one grouped ``percentile_approx`` per level; the fitted table has
one row per segment, bounded by the code vocabularies, so it is broadcast
when scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import strip_ws
from quayside.functions.time import elapsed_hours
from quayside.operators.flags import attach_flags, membership_flags
from quayside.plans.common import read_terminal
from quayside.schemas import ITEM
from quayside.sources.terminal import Terminal

# Segment levels, finest first.
LEVELS = (
    ("ARR_BY", "FEL", "ITEM_TYPE", "IS_R", "IS_O", "IS_D", "LENGTH"),
    ("ARR_BY", "FEL", "ITEM_TYPE", "IS_R"),
    ("ARR_BY", "FEL"),
    (),
)
# Training visits at which a segment counts as much as the level above it.
PARENT_WEIGHT = 30
HOLDOUT_MODULUS = 10

_ROW = [f.name for f in ITEM.fields]


def features(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """Arrival-time features of visit rows: stripped codes and class flags."""
    base = rows.select(
        "ITEM_KEY", "ARR_TS",
        F.coalesce(strip_ws("ARR_BY"), F.lit("?")).alias("ARR_BY"),
        F.coalesce(strip_ws("FEL"), F.lit("?")).alias("FEL"),
        F.coalesce(strip_ws("ITEM_TYPE"), F.lit("?")).alias("ITEM_TYPE"),
        F.coalesce(F.col("LENGTH"), F.lit(-1)).alias("LENGTH"),
        *[c for c in rows.columns if c == "LABEL"],
    )
    return attach_flags(base, flags, ["IS_R", "IS_O", "IS_D"])


def closed_visits(item: DataFrame) -> DataFrame:
    """One labelled row per closed key: its latest row with both times, a
    non-negative dwell and flag 'Y'; LABEL is that row's dwell hours."""
    ok = (
        F.col("ARR_TS").isNotNull() & F.col("DEP_TS").isNotNull()
        & (F.col("DEP_TS") >= F.col("ARR_TS")) & (strip_ws("HIST_FLG") == "Y")
    )
    best = item.filter(ok).groupBy("ITEM_KEY").agg(
        F.max(F.struct("DEP_TS", "ARR_TS", F.struct(*_ROW).alias("_row"))).alias("_b")
    )
    rows = best.select(*[F.col(f"_b._row.{c}").alias(c) for c in _ROW])
    return rows.withColumn("LABEL", elapsed_hours("ARR_TS", "DEP_TS"))


def open_visits(item: DataFrame, closed_keys: DataFrame) -> DataFrame:
    """For keys with no closed row, their latest row with an arrival."""
    rows = item.filter(F.col("ARR_TS").isNotNull()).join(closed_keys, "ITEM_KEY", "left_anti")
    best = rows.groupBy("ITEM_KEY").agg(F.max(F.struct("ARR_TS", F.struct(*_ROW).alias("_row"))).alias("_b"))
    return best.select(*[F.col(f"_b._row.{c}").alias(c) for c in _ROW])


def fit(train: DataFrame, levels=LEVELS) -> list[DataFrame]:
    """Per level, each segment's median of log1p(LABEL) and its visits."""
    y = F.log1p(F.col("LABEL"))
    return [
        train.groupBy(*keys).agg(F.percentile_approx(y, 0.5, 10_000).alias(f"_m{i}"), F.count(y).alias(f"_n{i}"))
        for i, keys in enumerate(levels)
    ]


def predict(rows: DataFrame, tables: list[DataFrame], levels=LEVELS) -> DataFrame:
    """PREDICTED_HOURS: the levels' medians blended from coarse to fine; 0 when
    there were no visits to learn from."""
    estimate: Column = F.lit(tables[-1].first()[0] or 0.0)  # the last level is one number
    for i in reversed(range(len(levels) - 1)):
        rows = rows.join(F.broadcast(tables[i]), list(levels[i]), "left")
        median, visits = F.col(f"_m{i}"), F.col(f"_n{i}")
        blended = (visits * median + PARENT_WEIGHT * estimate) / (visits + PARENT_WEIGHT)
        estimate = F.coalesce(blended, estimate)
    return rows.withColumn("PREDICTED_HOURS", F.greatest(F.expm1(estimate), F.lit(0.0)))


def dwell_predictions(t: Terminal) -> DataFrame:
    """Predictions for held-out closed keys (ITEM_KEY divisible by 10, never
    trained on) and for keys with no closed row."""
    flags = membership_flags({"IS_R": t.item_reefer, "IS_O": t.item_oog, "IS_D": t.item_dangerous})
    closed = features(closed_visits(t.item), flags)
    held_out = (F.col("ITEM_KEY") % HOLDOUT_MODULUS) == 0
    tables = fit(closed.filter(~held_out))
    targets = closed.filter(held_out).drop("LABEL").unionByName(
        features(open_visits(t.item, closed.select("ITEM_KEY")), flags)
    )
    return predict(targets, tables).select("ITEM_KEY", "PREDICTED_HOURS")


def dwell_time_model(spark: SparkSession, source: str) -> DataFrame:
    return dwell_predictions(read_terminal(spark, source))
