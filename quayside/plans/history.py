"""The history of container visits over successive full extracts.

Each delivery holds all visits as they are known on its day. The history keeps a
row for each stretch of deliveries in which a visit's state stayed the same, so
that a report can be repeated as of any past delivery (`as_of`).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import strip_ws
from quayside.sources.warehouse import Warehouse

STATE = ["CLOSED", "ARR_TS", "DEP_TS"]
HISTORY_COLUMNS = ["ITEM_KEY", "VALID_FROM", "VALID_TO", *STATE]


def visit_states(item: DataFrame) -> DataFrame:
    """One state for each visit key: that of a closed row before an open one,
    then of the latest departure, then of the latest arrival."""
    closed = F.coalesce(strip_ws("HIST_FLG") == "Y", F.lit(False)).alias("CLOSED")
    best = item.filter("ITEM_KEY IS NOT NULL").groupBy("ITEM_KEY").agg(F.max(F.struct(closed, "DEP_TS", "ARR_TS")).alias("state"))
    return best.select("ITEM_KEY", *[F.col(f"state.{c}").alias(c) for c in STATE])


def load_extract(warehouse: Warehouse, item: DataFrame, delivered: date) -> DataFrame:
    """Merge a full extract into visit_history and return the whole history.

    Rows in force end on the day of the first delivery that shows another state
    or lacks the key; a changed or new state starts a row. Deliveries must come
    in order of date: one that isn't later than the last is refused, so a load
    run twice can't end rows twice. Ended rows are copied as they are; only
    those in force meet the extract, which is as large as they are."""
    found = visit_states(item).select("ITEM_KEY", F.lit(delivered).alias("VALID_FROM"), F.lit(None).cast("date").alias("VALID_TO"), *STATE)
    if warehouse.exists("visit_history"):
        last = warehouse.load_id("visit_history")
        if last >= delivered.isoformat():
            raise ValueError(f"visit_history already holds the delivery of {last}; {delivered} is not later")
        known = warehouse.read("visit_history")
        both = known.filter("VALID_TO IS NULL").alias("old").join(found.alias("new"), F.col("old.ITEM_KEY") == F.col("new.ITEM_KEY"), "full")
        here, before = F.col("new.ITEM_KEY").isNotNull(), F.col("old.ITEM_KEY").isNotNull()
        same = here & before
        for c in STATE:
            same &= F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
        until = F.when(~same, F.lit(delivered)).alias("VALID_TO")
        old = F.struct("old.ITEM_KEY", "old.VALID_FROM", until, *[f"old.{c}" for c in STATE])
        new = F.struct(*[f"new.{c}" for c in HISTORY_COLUMNS])
        merged = both.select(F.explode(F.array_compact(F.array(F.when(before, old), F.when(here & ~same, new)))).alias("row")).select("row.*")
        found = known.filter("VALID_TO IS NOT NULL").unionByName(merged)
    return warehouse.publish("visit_history", found.select(*HISTORY_COLUMNS), load_id=delivered.isoformat())


def as_of(history: DataFrame, day: date) -> DataFrame:
    """The states of all visits as the last delivery up to `day` showed them."""
    in_force = (F.col("VALID_FROM") <= F.lit(day)) & (F.col("VALID_TO").isNull() | (F.col("VALID_TO") > F.lit(day)))
    return history.filter(in_force).select("ITEM_KEY", *STATE)
