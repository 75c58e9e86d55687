"""Container-visit analytics: arrivals, routes, dwell, open and current
visits, box revisits, time anomalies and distribution sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import strip_ws
from quayside.functions.time import cut_to_seconds, elapsed_hours, month_id
from quayside.operators.cleaning import LEGACY_KEY_LIMIT
from quayside.operators.flags import attach_flags, membership_flags
from quayside.operators.sequence import with_next
from quayside.plans.common import open_run, read_terminal
from quayside.schemas import ITEM
from quayside.sources.terminal import Terminal
from quayside.sources.warehouse import Warehouse

PERIOD_END = dt.datetime(2025, 1, 1)
ITEM_COLUMNS = [f.name for f in ITEM.fields]


def arrival_modes(item: DataFrame) -> DataFrame:
    """Distinct visits per arrival month and stripped arrival mode."""
    keyed = item.select(month_id("ARR_TS").alias("MONTH_ID"), strip_ws("ARR_BY").alias("ARR_BY"), "ITEM_KEY")
    return keyed.groupBy("MONTH_ID", "ARR_BY").agg(F.countDistinct("ITEM_KEY").alias("VISITS"))


def class_flags(t: Terminal) -> DataFrame:
    return membership_flags({"R": t.item_reefer, "O": t.item_oog, "D": t.item_dangerous})


def dwell_by_class(t: Terminal) -> DataFrame:
    """Mean dwell hours of distinct closed visits per cargo class; a visit
    is in every list it appears on, and general ('G') when on none."""
    visits = (
        t.item.select("ITEM_KEY", "ARR_TS", "DEP_TS")
        .filter(F.col("ARR_TS").isNotNull() & F.col("DEP_TS").isNotNull() & (F.col("DEP_TS") >= F.col("ARR_TS")))
        .distinct()
        .withColumn("HOURS", elapsed_hours("ARR_TS", "DEP_TS"))
    )
    flagged = attach_flags(visits, class_flags(t), ["R", "O", "D"])
    general = (F.col("R") + F.col("O") + F.col("D")) == 0
    classes = F.filter(
        F.array(
            F.when(F.col("R") == 1, F.lit("R")), F.when(F.col("O") == 1, F.lit("O")),
            F.when(F.col("D") == 1, F.lit("D")), F.when(general, F.lit("G")),
        ),
        lambda x: x.isNotNull(),
    )
    exploded = flagged.select(F.explode(classes).alias("ITEM_TYPE"), "HOURS")
    return exploded.groupBy("ITEM_TYPE").agg(
        F.count(F.lit(1)).alias("VISITS"), F.avg("HOURS").alias("AVG_DWELL_HOURS")
    )


def open_visits(item: DataFrame, as_of: dt.datetime = PERIOD_END) -> DataFrame:
    """Keys with no closed row (departed and flagged 'Y') that have a row
    with an arrival and no departure, from the earliest such row (ties:
    smallest ITEM_NO, NULL last), with whole hours in the yard at ``as_of``.
    One grouped aggregation, partially aggregated before the shuffle."""
    closed = F.col("DEP_TS").isNotNull() & (strip_ws("HIST_FLG") == "Y")
    is_open = F.col("ARR_TS").isNotNull() & F.col("DEP_TS").isNull()
    per_key = item.groupBy("ITEM_KEY").agg(
        F.max(F.when(closed, 1).otherwise(0)).alias("_closed"),
        F.min(F.when(is_open, F.struct("ARR_TS", F.col("ITEM_NO").isNull().alias("_nn"), "ITEM_NO"))).alias("_o"),
    )
    picked = per_key.filter((F.col("_closed") == 0) & F.col("_o").isNotNull())
    return picked.select(
        "ITEM_KEY", F.col("_o.ITEM_NO").alias("ITEM_NO"), F.col("_o.ARR_TS").alias("ARR_TS"),
        F.timestamp_diff("HOUR", F.col("_o.ARR_TS"), F.lit(as_of).cast("timestamp_ntz")).cast("bigint").alias("AGE_HOURS"),
    )


def current_versions(item: DataFrame) -> DataFrame:
    """One row per key: closed ('Y') first, then departed, then the latest
    departure, then the latest arrival (NULL last). Remaining ties are
    broken by the whole row, so the choice is deterministic and applying it
    to its own output changes nothing."""
    rank = F.struct(
        F.coalesce(strip_ws("HIST_FLG") == "Y", F.lit(False)).cast("int").alias("_y"),
        F.col("DEP_TS").isNotNull().cast("int").alias("_d"),
        F.col("DEP_TS").alias("_dep"),
        F.col("ARR_TS").alias("_arr"),
        F.struct(*ITEM_COLUMNS).alias("_row"),
    )
    best = item.groupBy("ITEM_KEY").agg(F.max(rank).alias("_best"))
    return best.select(*[F.col(f"_best._row.{c}").alias(c) for c in ITEM_COLUMNS])


def merge_current(warehouse: Warehouse, item: DataFrame) -> DataFrame:
    """Merge a batch of visit records into the table item_current, one row per
    key. Stored and new rows are ranked alike, so a batch that comes late or
    twice never replaces a later version."""
    if warehouse.exists("item_current"):
        item = warehouse.read("item_current").unionByName(item)
    return warehouse.publish("item_current", current_versions(item))


def gate_months_by_area(item: DataFrame, pregate: DataFrame) -> DataFrame:
    """Distinct receiving and delivering keys per month and stripped area;
    the month is the arrival's for receipts and the departure's for
    deliveries."""
    gate = pregate.select("ITEM_KEY", strip_ws("R_D").alias("R_D"), strip_ws("AREA").alias("AREA")).filter(
        F.col("R_D").isin("R", "D")
    ).distinct()
    months = F.array(
        F.struct(F.lit("R").alias("R_D"), month_id("ARR_TS").alias("MONTH_ID")),
        F.struct(F.lit("D").alias("R_D"), month_id("DEP_TS").alias("MONTH_ID")),
    )
    # Both sides are distinct: a key meets each of its areas once a month.
    keyed = gate.join(item.select("ITEM_KEY", F.inline(months)).distinct(), ["ITEM_KEY", "R_D"])
    return keyed.groupBy("MONTH_ID", "AREA").agg(
        F.count_if(F.col("R_D") == "R").alias("RECEIVES"), F.count_if(F.col("R_D") == "D").alias("DELIVERS")
    )


def route_matrix(item: DataFrame) -> DataFrame:
    """Distinct visits and distinct full visits per stripped receipt place,
    delivery place, arrival and departure mode."""
    dims = ["PLACE_OF_RECEIPT", "PLACE_OF_DELIVERY", "ARR_BY", "DEP_BY"]
    keyed = item.select(
        *[strip_ws(c).alias(c) for c in dims], "ITEM_KEY",
        (strip_ws("FEL") == "F").cast("int").alias("_full"),
    )
    per_key = keyed.groupBy(*dims, "ITEM_KEY").agg(F.max(F.coalesce("_full", F.lit(0))).alias("_full"))
    return per_key.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("VISITS"), F.sum("_full").cast("bigint").alias("FULL")
    )


def revisit_intervals(item: DataFrame) -> DataFrame:
    """For each current visit of a box, the next visit of the same box (by
    arrival, then key) and the hours from leaving to coming back. Days of
    arrival bucket the ordering, so a frequent box is not one task."""
    visits = current_versions(item).filter(F.col("ARR_TS").isNotNull() & F.col("ITEM_NO").isNotNull())
    visits = visits.select(strip_ws("ITEM_NO").alias("BOX"), "ITEM_KEY", "ARR_TS", "DEP_TS")
    nxt = with_next(visits, ["BOX"], ["ARR_TS", "ITEM_KEY"], F.to_date("ARR_TS"), ["ITEM_KEY", "ARR_TS"])
    return nxt.filter(F.col("NEXT_ITEM_KEY").isNotNull()).select(
        "ITEM_KEY", F.col("BOX").alias("ITEM_NO"), "NEXT_ITEM_KEY",
        elapsed_hours("DEP_TS", "NEXT_ARR_TS").alias("GAP_HOURS"),
    )


def time_anomalies(item: DataFrame) -> DataFrame:
    """Per key: departure before arrival, missing arrival, fractional
    seconds, both open and closed versions; keys with any flag."""
    flag = strip_ws("HIST_FLG")
    sub = (F.col("ARR_TS") != cut_to_seconds("ARR_TS")) | (F.col("DEP_TS") != cut_to_seconds("DEP_TS"))
    per_key = item.groupBy("ITEM_KEY").agg(
        F.coalesce(F.bool_or(F.col("DEP_TS") < F.col("ARR_TS")), F.lit(False)).alias("NEGATIVE_DWELL"),
        F.coalesce(F.bool_or(F.col("ARR_TS").isNull()), F.lit(False)).alias("MISSING_ARRIVAL"),
        F.coalesce(F.bool_or(F.coalesce(sub, F.lit(False))), F.lit(False)).alias("SUBSECOND"),
        (F.coalesce(F.bool_or(flag == "Y"), F.lit(False)) & F.coalesce(F.bool_or(flag == "N"), F.lit(False))).alias(
            "OPEN_AND_CLOSED"
        ),
    )
    return per_key.filter(
        F.col("NEGATIVE_DWELL") | F.col("MISSING_ARRIVAL") | F.col("SUBSECOND") | F.col("OPEN_AND_CLOSED")
    )


def dwell_quantiles(item: DataFrame, pregate: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact visit count and approximate 50th, 90th and 99th percentile dwell
    hours per stripped gate area. ``percentile_approx`` keeps a bounded
    sketch per group; its rank error is at most VISITS / ``accuracy``."""
    areas = pregate.select("ITEM_KEY", strip_ws("AREA").alias("AREA")).dropna(subset=["AREA"]).distinct()
    visits = item.select("ITEM_KEY", "ARR_TS", "DEP_TS").filter(
        F.col("ARR_TS").isNotNull() & F.col("DEP_TS").isNotNull() & (F.col("DEP_TS") >= F.col("ARR_TS"))
    ).distinct()
    population = areas.join(visits, "ITEM_KEY").withColumn("HOURS", elapsed_hours("ARR_TS", "DEP_TS"))
    q = F.percentile_approx("HOURS", [0.5, 0.9, 0.99], accuracy)
    out = population.groupBy("AREA").agg(F.count(F.lit(1)).alias("VISITS"), q.alias("_q"))
    return out.select(
        "AREA", "VISITS", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"), F.col("_q")[2].alias("P99")
    )


def approx_boxes_per_month(item: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct stripped box numbers arriving per month. A theta
    sketch keeps at most 2 ** ``lg_entries`` hashes a month: up to that many
    boxes the count is exact, beyond it the standard error is below 1 %."""
    boxes = item.filter(F.col("ARR_TS").isNotNull() & F.col("ITEM_NO").isNotNull())
    sketch = F.theta_sketch_agg(strip_ws("ITEM_NO"), lg_entries)
    return boxes.groupBy(month_id("ARR_TS").alias("MONTH_ID")).agg(
        F.theta_sketch_estimate(sketch).cast("bigint").alias("BOXES")
    )


LEGACY_TABLES = ("item", "pregate_transact", "item_location", "item_reefer", "item_oog", "item_dangerous")


def legacy_keys(t: Terminal, limit: int = LEGACY_KEY_LIMIT) -> DataFrame:
    """Rows and distinct keys below ``limit`` in each keyed extract, also
    when there are none."""
    frames = t.frames()
    parts = []
    for name in LEGACY_TABLES:
        low = F.col("ITEM_KEY") < limit
        parts.append(
            frames[name].agg(
                F.count_if(low).alias("ROWS_BELOW"),
                F.countDistinct(F.when(low, F.col("ITEM_KEY"))).alias("KEYS_BELOW"),
            ).select(F.lit(name).alias("TABLE_NAME"), "ROWS_BELOW", "KEYS_BELOW")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- jobs --------------------------------------------------------------------

def monthly_arrival_modes(spark: SparkSession, source: str) -> DataFrame:
    return arrival_modes(read_terminal(spark, source).item)


def dwell_by_cargo_class(spark: SparkSession, source: str) -> DataFrame:
    return dwell_by_class(read_terminal(spark, source))


def open_visits_snapshot(spark: SparkSession, source: str) -> DataFrame:
    return open_visits(read_terminal(spark, source).item)


def item_current_version(spark: SparkSession, source: str, schema: str | None = None) -> DataFrame:
    """Upsert each key's current visit record into item_current."""
    warehouse = open_run(spark, "item_current", schema)
    return merge_current(warehouse, read_terminal(spark, source).item)


def gate_moves_monthly_by_area(spark: SparkSession, source: str) -> DataFrame:
    t = read_terminal(spark, source)
    return gate_months_by_area(t.item, t.pregate_transact)


def visit_route_matrix(spark: SparkSession, source: str) -> DataFrame:
    return route_matrix(read_terminal(spark, source).item)


def box_revisit_intervals(spark: SparkSession, source: str) -> DataFrame:
    return revisit_intervals(read_terminal(spark, source).item)


def visit_time_anomalies(spark: SparkSession, source: str) -> DataFrame:
    return time_anomalies(read_terminal(spark, source).item)


def dwell_quantiles_by_area(spark: SparkSession, source: str) -> DataFrame:
    t = read_terminal(spark, source)
    return dwell_quantiles(t.item, t.pregate_transact)


def approx_distinct_boxes_monthly(spark: SparkSession, source: str) -> DataFrame:
    return approx_boxes_per_month(read_terminal(spark, source).item)


def legacy_key_report(spark: SparkSession, source: str) -> DataFrame:
    return legacy_keys(read_terminal(spark, source))


# -- DuckDB statements of the same results -------------------------------------

def _s(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


ARRIVAL_MODES_SQL = f"""
SELECT strftime(ARR_TS, '%Y%m') AS MONTH_ID, {_s('ARR_BY')} AS ARR_BY,
       CAST(count(DISTINCT ITEM_KEY) AS BIGINT) AS VISITS
FROM item GROUP BY 1, 2
"""

DWELL_BY_CLASS_SQL = """
WITH v AS (SELECT DISTINCT ITEM_KEY, ARR_TS, DEP_TS FROM item
           WHERE ARR_TS IS NOT NULL AND DEP_TS IS NOT NULL AND DEP_TS >= ARR_TS),
f AS (SELECT v.*, (epoch_us(DEP_TS) - epoch_us(ARR_TS)) / 3600000000.0 AS h,
             ITEM_KEY IN (SELECT ITEM_KEY FROM item_reefer) AS r,
             ITEM_KEY IN (SELECT ITEM_KEY FROM item_oog) AS o,
             ITEM_KEY IN (SELECT ITEM_KEY FROM item_dangerous) AS d FROM v),
c AS (SELECT 'R' AS t, h FROM f WHERE r UNION ALL SELECT 'O', h FROM f WHERE o
      UNION ALL SELECT 'D', h FROM f WHERE d UNION ALL SELECT 'G', h FROM f WHERE NOT (r OR o OR d))
SELECT t AS ITEM_TYPE, CAST(count(*) AS BIGINT) AS VISITS, avg(h) AS AVG_DWELL_HOURS FROM c GROUP BY t
"""

OPEN_VISITS_SQL = f"""
WITH closed AS (SELECT DISTINCT ITEM_KEY FROM item WHERE DEP_TS IS NOT NULL AND {_s('HIST_FLG')} = 'Y'),
o AS (SELECT * FROM item WHERE ARR_TS IS NOT NULL AND DEP_TS IS NULL
      AND ITEM_KEY NOT IN (SELECT ITEM_KEY FROM closed)),
r AS (SELECT *, row_number() OVER (PARTITION BY ITEM_KEY ORDER BY ARR_TS, ITEM_NO NULLS LAST) AS rn FROM o)
SELECT ITEM_KEY, ITEM_NO, ARR_TS,
       CAST((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(ARR_TS)) // 3600000000 AS BIGINT) AS AGE_HOURS
FROM r WHERE rn = 1
"""

GATE_MONTHS_BY_AREA_SQL = f"""
WITH p AS (SELECT DISTINCT CASE WHEN {_s('g.R_D')} = 'R' THEN strftime(i.ARR_TS, '%Y%m')
                                ELSE strftime(i.DEP_TS, '%Y%m') END AS MONTH_ID,
                  {_s('g.AREA')} AS AREA, {_s('g.R_D')} AS R_D, g.ITEM_KEY
           FROM pregate_transact g JOIN item i USING (ITEM_KEY) WHERE {_s('g.R_D')} IN ('R', 'D'))
SELECT MONTH_ID, AREA, CAST(count(*) FILTER (WHERE R_D = 'R') AS BIGINT) AS RECEIVES,
       CAST(count(*) FILTER (WHERE R_D = 'D') AS BIGINT) AS DELIVERS
FROM p GROUP BY 1, 2
"""

ROUTE_MATRIX_SQL = f"""
SELECT {_s('PLACE_OF_RECEIPT')} AS PLACE_OF_RECEIPT, {_s('PLACE_OF_DELIVERY')} AS PLACE_OF_DELIVERY,
       {_s('ARR_BY')} AS ARR_BY, {_s('DEP_BY')} AS DEP_BY,
       CAST(count(DISTINCT ITEM_KEY) AS BIGINT) AS VISITS,
       CAST(count(DISTINCT ITEM_KEY) FILTER (WHERE {_s('FEL')} = 'F') AS BIGINT) AS FULL
FROM item GROUP BY 1, 2, 3, 4
"""

VISIT_TIME_ANOMALIES_SQL = f"""
SELECT * FROM (
  SELECT ITEM_KEY,
         coalesce(bool_or(DEP_TS < ARR_TS), false) AS NEGATIVE_DWELL,
         coalesce(bool_or(ARR_TS IS NULL), false) AS MISSING_ARRIVAL,
         coalesce(bool_or(coalesce(ARR_TS <> date_trunc('second', ARR_TS), false)
                          OR coalesce(DEP_TS <> date_trunc('second', DEP_TS), false)), false) AS SUBSECOND,
         coalesce(bool_or({_s('HIST_FLG')} = 'Y'), false) AND coalesce(bool_or({_s('HIST_FLG')} = 'N'), false)
           AS OPEN_AND_CLOSED
  FROM item GROUP BY ITEM_KEY)
WHERE NEGATIVE_DWELL OR MISSING_ARRIVAL OR SUBSECOND OR OPEN_AND_CLOSED
"""

LEGACY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS TABLE_NAME, CAST(count(*) FILTER (WHERE ITEM_KEY < 10000000) AS BIGINT) AS ROWS_BELOW, "
    f"CAST(count(DISTINCT ITEM_KEY) FILTER (WHERE ITEM_KEY < 10000000) AS BIGINT) AS KEYS_BELOW FROM {t}"
    for t in LEGACY_TABLES
)
