"""Keeping the event star schema up to date with corrected deliveries.

The warehouse keeps a digest of each container's records and its share of the
event totals. A new delivery is compared by digest; of the containers that
changed, the old share is taken out of the totals and the new one, which alone
is computed from the records, put in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.plans.star import F_TRANSACT_COLUMNS, event_shares, event_totals, total_columns, write_star_schema
from quayside.sources.terminal import Terminal
from quayside.sources.warehouse import Warehouse

CELL = ["DATE_ID", "LOC_ID", "R_D", "LENGTH", "ITEM_TYPE"]
FIGURES = ["QUANTITY", "SUM_DURATION"]


def container_digests(t: Terminal) -> DataFrame:
    """ITEM_KEY with the number and the summed hashes of its records in all
    tables. Their order doesn't matter, repeats count."""
    hashes = [
        df.select("ITEM_KEY", F.xxhash64(F.lit(name), *df.columns, *[F.isnull(c) for c in df.columns]).cast("decimal(20,0)").alias("_hash"))
        for name, df in t.frames().items() if "ITEM_KEY" in df.columns
    ]
    return reduce(DataFrame.union, hashes).groupBy("ITEM_KEY").agg(F.sum("_hash").alias("DIGEST"), F.count(F.lit(1)).alias("RECORDS"))


def changed_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Containers that only one delivery has, or whose digests differ."""
    both = old.union(new).groupBy("ITEM_KEY", "DIGEST", "RECORDS").agg(F.count(F.lit(1)).alias("_n"))
    return both.filter("_n = 1").select("ITEM_KEY").distinct()


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells of f_transact whose figures differ, with both; 0 stands for a cell
    that one side lacks."""
    sides = [
        df.select(*CELL, *[(F.col(c) if kept else F.lit(0).cast("long")).alias(f"{name}_{c}") for c in FIGURES for name, kept in (("OLD", df is old), ("NEW", df is new))])
        for df in (old, new)
    ]
    figures = [f"{name}_{c}" for c in FIGURES for name in ("OLD", "NEW")]
    cells = sides[0].union(sides[1]).groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in figures])
    return cells.filter("OLD_QUANTITY <> NEW_QUANTITY OR OLD_SUM_DURATION <> NEW_SUM_DURATION")


def load_delivery(warehouse: Warehouse, t: Terminal) -> DataFrame | None:
    """Bring the star schema of ``warehouse`` up to date with the whole delivery
    ``t`` and return the changed cells of f_transact, or None after a first load.

    The digests are published last and name the totals and shares that belong to
    them. A load that stops earlier has no effect on the next one, which starts
    from the last complete state."""
    digests = warehouse.write_version("container_digests", container_digests(t))
    state = warehouse.load_id("container_digests")
    if state is None:
        before, shares = None, warehouse.write_version("event_shares", event_shares(t))
        totals = event_totals(warehouse.read_version(shares))
    else:
        old_totals, old_shares = state.split()
        before = warehouse.read_version(warehouse.write_version("f_transact_before", warehouse.read("f_transact").select(*F_TRANSACT_COLUMNS)))
        changed = warehouse.write_version("changed_keys", changed_keys(warehouse.read("container_digests"), warehouse.read_version(digests)))
        keys = warehouse.read_version(changed)
        theirs = {name: df.join(keys, "ITEM_KEY", "left_semi") for name, df in t.frames().items() if "ITEM_KEY" in df.columns}
        new = warehouse.write_version("event_shares", event_shares(t.replace(**theirs)))
        gone = warehouse.read(old_shares).join(keys, "ITEM_KEY", "left_semi").withColumns({c: -F.col(c) for c in FIGURES})
        parts = [df.select(*total_columns(), *FIGURES) for df in (warehouse.read(old_totals), gone, warehouse.read_version(new))]
        totals = event_totals(reduce(DataFrame.union, parts)).filter("QUANTITY <> 0")
        shares = warehouse.merge_versions(old_shares, new, ("ITEM_KEY",), touched=changed)
    star = write_star_schema(warehouse, totals, t.yard_area)
    warehouse.commit([*star, shares])
    warehouse.commit([digests], load_id=f"{star[0].name} {shares.name}")
    if before is None:
        return None
    return fact_changes(before, warehouse.read("f_transact").select(*F_TRANSACT_COLUMNS))
