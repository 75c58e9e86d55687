"""The refresh of the whole terminal warehouse: staging tables, the throughput
star and the event star, under names that later jobs find them by."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.audits import duplicate_keys
from quayside.plans.common import side_by_side
from quayside.plans.events import gate_event_rows, rejected_items
from quayside.plans.staging import clean_extract
from quayside.plans.star import totals_of_events, write_star_schema
from quayside.plans.transact import dim_location_rows, fact_transact_rows, gate_reach, stg_transact_rows
from quayside.schemas import STAGING_NAMES
from quayside.sources.terminal import Terminal
from quayside.sources.warehouse import Warehouse

WAREHOUSE_TABLES = (
    *STAGING_NAMES.values(), "stg_transact", "transact_key_audit", "dim_location", "fact_transact",
    "stg_events", "gate_events_rejects", "d_location", "d_date", "f_transact",
)


def refresh_warehouse(warehouse: Warehouse, t: Terminal) -> None:
    """Rebuild every table of ``warehouse`` from the extracts.

    All tables are written and audited before the first name shows its new one,
    so a refresh that stops earlier leaves the previous run's tables. Running it
    again on the same extracts changes nothing."""
    written = []

    def write(table: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        version = warehouse.write_version(table, rows, partition_by)
        written.append(version)
        return warehouse.read_version(version)

    def stage(extract: tuple[str, DataFrame]) -> DataFrame:
        name, rows = extract
        return write(STAGING_NAMES[name], clean_extract(name, rows))

    def throughput() -> None:
        frames = t.frames()
        staged = Terminal(**dict(zip(frames, side_by_side(stage, frames.items()), strict=True)))
        reach = write("gate_reach", gate_reach(staged))
        stg = write("stg_transact", stg_transact_rows(staged, reach=reach))
        write("transact_key_audit", duplicate_keys(stg, ["ITEM_KEY"]))
        write("dim_location", dim_location_rows(staged, reach))
        write("fact_transact", fact_transact_rows(stg).repartition("YEAR", "MONTH"), ("YEAR", "MONTH"))

    def events() -> None:
        # The totals are read off the written events, not joined a second time.
        rows = write("stg_events", gate_event_rows(t))
        written.extend(write_star_schema(warehouse, totals_of_events(rows), t.yard_area))
        write("gate_events_rejects", rejected_items(t.item))

    side_by_side(lambda tables: tables(), (throughput, events))
    warehouse.commit(written)


def table_sizes(warehouse: Warehouse, tables: tuple[str, ...] = WAREHOUSE_TABLES) -> DataFrame:
    """TABLE_NAME and ROWS of the named tables of ``warehouse``."""
    counts = [warehouse.read(t).agg(F.count(F.lit(1)).alias("ROWS")).select(F.lit(t).alias("TABLE_NAME"), "ROWS")
              for t in tables]
    return reduce(DataFrame.unionByName, counts)
