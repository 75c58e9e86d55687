"""Reports across the throughput and event tables: subtotals by time and
place, the busiest moment of each yard area, and the container moves on which
the two facts disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import strip_ws
from quayside.functions.time import month_id
from quayside.operators.sequence import running_sum
from quayside.operators.skew import spread
from quayside.plans.common import read_terminal
from quayside.plans.events import gate_event_counts
from quayside.plans.staging import cleaned
from quayside.plans.star import moves_per_stack, stack_dimension_rows, with_location_ids
from quayside.plans.transact import stg_transact_rows, teu_of
from quayside.plans.visits import current_versions
from quayside.sources.terminal import Terminal

TIME_SETS = ([], ["YEAR"], ["YEAR", "MONTH"])
PLACE_SETS = ([], ["REGION"], ["REGION", "AREA"])


def subtotals(stg: DataFrame) -> DataFrame:
    """Containers, TEU and mean dwell of stg_transact rows for every pair of a
    time level ('all', 'year', 'month') and a place level ('all', 'region',
    'area'). Columns that a level does not group by are NULL; a NULL value in
    the rows forms a group of its own at the levels that do."""
    rows = stg.select(
        "ITEM_KEY", "R_D", "EXEC_TIME", "REGION", "AREA", teu_of(F.col("LENGTH")).alias("TEU"),
        F.year("ARR_TS").alias("YEAR"), F.month("ARR_TS").alias("MONTH"),
    )
    sets = [[F.col(c) for c in [*time, *place]] for time in TIME_SETS for place in PLACE_SETS]
    keys = ["YEAR", "MONTH", "REGION", "AREA"]
    grouped = rows.groupingSets(sets, *keys).agg(
        *[F.grouping(c).alias(f"_no_{c}") for c in keys],
        F.countDistinct("ITEM_KEY").alias("CONTAINERS"),
        *[F.sum(F.when(F.col("R_D") == d, F.col("TEU")).otherwise(0)).alias(f"TEU_{d}") for d in ("R", "D")],
        F.avg("EXEC_TIME").alias("AVG_HOURS"),
    )

    def level(coarse: str, fine: str, names: tuple[str, str]):
        return F.when(F.col(f"_no_{coarse}") == 1, "all").when(F.col(f"_no_{fine}") == 1, names[0]).otherwise(names[1])

    return grouped.select(
        level("YEAR", "MONTH", ("year", "month")).alias("TIME_LEVEL"),
        level("REGION", "AREA", ("region", "area")).alias("PLACE_LEVEL"),
        *keys, "CONTAINERS", "TEU_R", "TEU_D", "AVG_HOURS",
    )


def peak_occupancy(item: DataFrame, pregate: DataFrame) -> DataFrame:
    """Per stripped gate area, the most containers present at one instant and
    the earliest instant with that many. A current visit is present from its
    arrival up to, not including, its departure. Arrivals and departures are
    netted per instant and summed up day by day, so no task holds an area."""
    visits = current_versions(item).select("ITEM_KEY", "ARR_TS", "DEP_TS").filter(
        F.col("ARR_TS").isNotNull() & (F.col("DEP_TS").isNull() | (F.col("DEP_TS") > F.col("ARR_TS")))
    )
    areas = pregate.select("ITEM_KEY", strip_ws("AREA").alias("AREA")).dropna().distinct()
    steps = F.array(
        F.struct(F.col("ARR_TS").alias("TS"), F.lit(1).alias("STEP")),
        F.struct(F.col("DEP_TS").alias("TS"), F.lit(-1).alias("STEP")),
    )
    changes = areas.join(visits, "ITEM_KEY").select("AREA", F.inline(steps)).filter(F.col("TS").isNotNull())
    net = changes.groupBy("AREA", "TS").agg(F.sum("STEP").alias("STEP"))
    present = running_sum(net, ["AREA"], ["TS"], F.to_date("TS"), "STEP", "PRESENT")
    first = F.min(F.struct((-F.col("PRESENT")).alias("n"), "TS"))
    return present.groupBy("AREA").agg(first.alias("_first")).select(
        "AREA", (-F.col("_first.n")).alias("PEAK"), F.col("_first.TS").alias("PEAK_TS")
    )


def reconciled_facts(t: Terminal) -> DataFrame:
    """Per container and direction, how many rows stand behind the monthly
    throughput fact and how many behind the event fact, with the earliest month
    of each. Events are counted per container and stack, never paired."""
    key = ["ITEM_KEY", "R_D"]
    transact = stg_transact_rows(cleaned(t)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("TRANSACT_ROWS"), F.min(month_id("ARR_TS")).alias("TRANSACT_MONTH")
    )
    records = gate_event_counts(t).groupBy(*key, "AREA").agg(
        F.sum("RECORDS").alias("RECORDS"), F.min(month_id("EXEC_TS")).alias("EVENT_MONTH")
    )
    located = with_location_ids(
        records.join(moves_per_stack(t.item_location), "ITEM_KEY"), stack_dimension_rows(t.yard_area)
    )
    events = located.groupBy(*key).agg(
        F.sum(F.col("RECORDS") * F.col("MOVES")).alias("EVENT_ROWS"), F.min("EVENT_MONTH").alias("EVENT_MONTH")
    )
    status = F.when(F.col("EVENT_ROWS").isNull(), "transact only").when(
        F.col("TRANSACT_ROWS").isNull(), "events only"
    ).otherwise("both")
    return transact.join(events, key, "full").select(
        *key, status.alias("STATUS"),
        F.coalesce("TRANSACT_ROWS", F.lit(0)).alias("TRANSACT_ROWS"),
        F.coalesce("EVENT_ROWS", F.lit(0)).alias("EVENT_ROWS"),
        "TRANSACT_MONTH", "EVENT_MONTH",
    )


# -- jobs --------------------------------------------------------------------

def throughput_report_subtotals(spark: SparkSession, source: str) -> DataFrame:
    t = read_terminal(spark, source)
    # Visits and gate moves are cleaned and joined where their key is dealt to. One
    # key can own many yard moves, so these are dealt out by their time as well.
    t = t.replace(
        item=spread(t.item, "ITEM_KEY"), pregate_transact=spread(t.pregate_transact, "ITEM_KEY"),
        item_location=spread(t.item_location, "ITEM_KEY", "EXEC_TS"),
    )
    return subtotals(stg_transact_rows(cleaned(t)))


def area_peak_occupancy(spark: SparkSession, source: str) -> DataFrame:
    t = read_terminal(spark, source)
    return peak_occupancy(t.item, t.pregate_transact)


def fact_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return reconciled_facts(read_terminal(spark, source))


# -- DuckDB statements of the same results -------------------------------------

PEAK_OCCUPANCY_SQL = r"""
WITH latest AS (
  SELECT ITEM_KEY, ARR_TS, DEP_TS FROM item
  QUALIFY row_number() OVER (PARTITION BY ITEM_KEY ORDER BY
    coalesce(regexp_replace(HIST_FLG, '^\s+|\s+$', '', 'g') = 'Y', false) DESC,
    DEP_TS DESC NULLS LAST, ARR_TS DESC NULLS LAST) = 1
), stay AS (
  SELECT DISTINCT regexp_replace(g.AREA, '^\s+|\s+$', '', 'g') AS AREA, l.*
  FROM latest l JOIN pregate_transact g USING (ITEM_KEY)
  WHERE g.AREA IS NOT NULL AND ARR_TS IS NOT NULL AND (DEP_TS IS NULL OR DEP_TS > ARR_TS)
), counted AS (
  SELECT a.AREA, a.ARR_TS AS TS, count(DISTINCT b.ITEM_KEY) AS n
  FROM stay a JOIN stay b ON a.AREA = b.AREA AND b.ARR_TS <= a.ARR_TS AND (b.DEP_TS IS NULL OR b.DEP_TS > a.ARR_TS)
  GROUP BY a.AREA, a.ARR_TS
)
SELECT AREA, n AS PEAK, TS AS PEAK_TS FROM counted
QUALIFY row_number() OVER (PARTITION BY AREA ORDER BY n DESC, TS) = 1
"""
