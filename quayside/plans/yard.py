"""Yard analytics over the yard moves and visits: move counts, stays in a
stack, daily occupancy, monthly stack activity, and the records that fall
outside the yard layout or the visit window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.text import rstrip_blanks, strip_ws
from quayside.functions.time import elapsed_seconds, month_id
from quayside.operators.sequence import with_next
from quayside.operators.skew import salted_join, spread
from quayside.plans.common import read_terminal

PERIOD_START = dt.date(2019, 1, 1)
PERIOD_END = dt.date(2024, 12, 31)


def _moves(spark: SparkSession, source: str) -> DataFrame:
    return read_terminal(spark, source).item_location


def distinct_moves(item_location: DataFrame) -> DataFrame:
    """Distinct (ITEM_KEY, STACK, EXEC_TS) with a time; a NULL stack stays a value."""
    return item_location.select("ITEM_KEY", "STACK", "EXEC_TS").filter(F.col("EXEC_TS").isNotNull()).distinct()


def top_moved(item_location: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keys with the most yard-move rows (repeats included), ties
    by smaller key. The count is partially aggregated before the shuffle and
    the top ``n`` is taken without a global sort."""
    counts = item_location.groupBy("ITEM_KEY").agg(F.count(F.lit(1)).alias("MOVES"))
    top = counts.orderBy(F.col("MOVES").desc(), F.col("ITEM_KEY").asc()).limit(n)
    w = Window.orderBy(F.col("MOVES").desc(), F.col("ITEM_KEY").asc())
    return top.select(F.row_number().over(w).cast("int").alias("RANK"), "ITEM_KEY", "MOVES")


def moves_per_visit(item: DataFrame, item_location: DataFrame) -> DataFrame:
    """Distribution of item keys by their number of distinct (STACK,
    EXEC_TS) moves (NULLs count as values); keys without moves count 0."""
    per_key = (
        item_location.select("ITEM_KEY", "STACK", "EXEC_TS").distinct()
        .groupBy("ITEM_KEY").agg(F.count(F.lit(1)).alias("MOVES"))
    )
    keys = item.select("ITEM_KEY").distinct()
    counted = keys.join(per_key, "ITEM_KEY", "left").select(
        F.coalesce(F.col("MOVES"), F.lit(0)).cast("bigint").alias("MOVES")
    )
    return counted.groupBy("MOVES").agg(F.count(F.lit(1)).alias("VISITS"))


def stack_stays(item_location: DataFrame) -> DataFrame:
    """Each distinct move with the time of the key's next move (by EXEC_TS,
    then STACK, NULL first) and the whole seconds in between. Days bucket
    the ordering, so one key's moves are spread over many tasks."""
    moves = distinct_moves(item_location)
    nxt = with_next(moves, ["ITEM_KEY"], ["EXEC_TS", "STACK"], F.to_date("EXEC_TS"), ["EXEC_TS"])
    return nxt.select(
        "ITEM_KEY", "STACK",
        F.col("EXEC_TS").alias("FROM_TS"),
        F.col("NEXT_EXEC_TS").alias("TO_TS"),
        elapsed_seconds("EXEC_TS", "NEXT_EXEC_TS").alias("SECONDS"),
    )


def daily_occupancy(item: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Distinct containers in the yard at the end of each day from ``start``
    to ``end``.

    A visit row is in the yard at the end of day D when it arrived before the
    next midnight and had not left by then, i.e. on the days
    [date(ARR_TS), date(DEP_TS) - 1]. Instead of expanding each row into its
    days, each key contributes +1 when it enters the yard and -1 when it
    leaves (merging its overlapping rows), and a running sum over the
    calendar gives the count. Per key the sweep has at most one row per day.
    """
    p0, p1 = F.lit(start), F.lit(end)
    spans = item.filter(F.col("ARR_TS").isNotNull()).select(
        "ITEM_KEY",
        F.greatest(F.to_date("ARR_TS"), p0).alias("FIRST"),
        F.least(
            F.coalesce(F.date_sub(F.to_date("DEP_TS"), 1), p1), p1
        ).alias("LAST"),
    ).filter(F.col("FIRST") <= F.col("LAST"))
    deltas = spans.select("ITEM_KEY", F.col("FIRST").alias("DAY"), F.lit(1).alias("D")).unionByName(
        spans.select("ITEM_KEY", F.date_add("LAST", 1).alias("DAY"), F.lit(-1).alias("D"))
    )
    per_day = deltas.groupBy("ITEM_KEY", "DAY").agg(F.sum("D").alias("D"))
    w = Window.partitionBy("ITEM_KEY").orderBy("DAY")
    cover = per_day.withColumn("IN", F.sum("D").over(w.rowsBetween(Window.unboundedPreceding, 0)) > 0)
    cover = cover.withColumn("WAS", F.coalesce(F.lag("IN").over(w), F.lit(False)))
    changes = cover.filter(F.col("IN") != F.col("WAS")).groupBy("DAY").agg(
        F.sum(F.when(F.col("IN"), 1).otherwise(-1)).alias("CHANGE")
    )
    days = item.sparkSession.range(1).select(F.explode(F.sequence(p0, p1)).alias("DAY"))
    # The calendar has one row per day of the period, so the running sum
    # over it is a small single-partition window.
    calendar = days.join(changes, "DAY", "left")
    run = Window.orderBy("DAY").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.select(
        "DAY", F.sum(F.coalesce(F.col("CHANGE"), F.lit(0))).over(run).cast("bigint").alias("CONTAINERS")
    )


def monthly_stack_activity(item_location: DataFrame) -> DataFrame:
    """Per month and stripped stack: distinct (key, time) moves and distinct
    containers. A container's moves in one stack and month meet in one task, so
    both are counted there and only sums are shuffled again."""
    moves = item_location.filter(F.col("EXEC_TS").isNotNull() & F.col("STACK").isNotNull()).select(
        month_id("EXEC_TS").alias("MONTH_ID"), strip_ws("STACK").alias("STACK"), "ITEM_KEY", "EXEC_TS"
    )
    per_key = spread(moves, "MONTH_ID", "STACK", "ITEM_KEY").distinct().groupBy("MONTH_ID", "STACK", "ITEM_KEY").agg(F.count(F.lit(1)).alias("N"))
    return per_key.groupBy("MONTH_ID", "STACK").agg(
        F.sum("N").cast("bigint").alias("MOVES"), F.count(F.lit(1)).alias("CONTAINERS")
    )


def moves_outside_window(item: DataFrame, item_location: DataFrame) -> DataFrame:
    """Distinct moves dated before the key's first arrival ('before') or
    after its last departure ('after'); keys without an arrival are skipped
    and keys without a departure have no end."""
    windows = item.groupBy("ITEM_KEY").agg(
        F.min("ARR_TS").alias("_START"), F.max("DEP_TS").alias("_END")
    ).filter(F.col("_START").isNotNull())
    joined = salted_join(windows, distinct_moves(item_location), ["ITEM_KEY"])
    side = F.when(F.col("EXEC_TS") < F.col("_START"), "before").when(
        F.col("_END").isNotNull() & (F.col("EXEC_TS") > F.col("_END")), "after"
    )
    return joined.select("ITEM_KEY", "STACK", "EXEC_TS", side.alias("SIDE")).filter(F.col("SIDE").isNotNull())


def unmatched_positions(pregate: DataFrame, item_location: DataFrame, yard_area: DataFrame) -> DataFrame:
    """(AREA, STACK) pairs of gate rows and yard moves of the same key that no
    yard_area row has (trailing blanks ignored, NULL never matching), with
    the number of such pairs. Both sides are counted per key first, so the
    pairs are never materialised one by one."""
    gates = pregate.groupBy("ITEM_KEY", rstrip_blanks("AREA").alias("AREA")).agg(F.count(F.lit(1)).alias("G"))
    moves = item_location.groupBy("ITEM_KEY", rstrip_blanks("STACK").alias("STACK")).agg(
        F.count(F.lit(1)).alias("M")
    )
    layout = F.broadcast(
        yard_area.select(rstrip_blanks("AREA").alias("AREA"), rstrip_blanks("STACK").alias("STACK"))
        .dropna().distinct().withColumn("_known", F.lit(True))
    )
    pairs = gates.join(moves, "ITEM_KEY").join(layout, ["AREA", "STACK"], "left")
    return (
        pairs.filter(F.col("_known").isNull())
        .groupBy("AREA", "STACK")
        .agg(F.sum(F.col("G") * F.col("M")).cast("bigint").alias("PAIRS"))
    )


def region_conflicts(yard_area: DataFrame) -> DataFrame:
    """Areas listed under two or more regions (white space stripped), with
    the number of their stacks that are themselves in two or more regions."""
    y = yard_area.select(
        strip_ws("AREA").alias("AREA"), strip_ws("STACK").alias("STACK"), strip_ws("REGION").alias("REGION")
    ).filter(F.col("REGION").isNotNull())
    areas = y.groupBy("AREA").agg(F.countDistinct("REGION").alias("REGIONS")).filter(F.col("REGIONS") >= 2)
    stacks = (
        y.filter(F.col("STACK").isNotNull())
        .groupBy("AREA", "STACK").agg(F.countDistinct("REGION").alias("N"))
        .filter(F.col("N") >= 2)
        .groupBy("AREA").agg(F.count(F.lit(1)).alias("CONFLICTING_STACKS"))
    )
    return areas.join(stacks, "AREA", "left").select(
        "AREA", F.col("REGIONS").cast("bigint"),
        F.coalesce(F.col("CONFLICTING_STACKS"), F.lit(0)).cast("bigint").alias("CONFLICTING_STACKS"),
    )


# -- jobs --------------------------------------------------------------------

def top_moved_containers(spark: SparkSession, source: str) -> DataFrame:
    return top_moved(_moves(spark, source))


def moves_per_visit_distribution(spark: SparkSession, source: str) -> DataFrame:
    t = read_terminal(spark, source)
    return moves_per_visit(t.item, t.item_location)


def stack_dwell_segments(spark: SparkSession, source: str) -> DataFrame:
    return stack_stays(_moves(spark, source))


def yard_occupancy_daily(spark: SparkSession, source: str) -> DataFrame:
    return daily_occupancy(read_terminal(spark, source).item)


def stack_monthly_activity(spark: SparkSession, source: str) -> DataFrame:
    return monthly_stack_activity(_moves(spark, source))


def moves_outside_visit_window(spark: SparkSession, source: str) -> DataFrame:
    t = read_terminal(spark, source)
    return moves_outside_window(t.item, t.item_location)


def unmatched_yard_positions(spark: SparkSession, source: str) -> DataFrame:
    t = read_terminal(spark, source)
    return unmatched_positions(t.pregate_transact, t.item_location, t.yard_area)


def area_region_conflicts(spark: SparkSession, source: str) -> DataFrame:
    return region_conflicts(read_terminal(spark, source).yard_area)


# -- DuckDB statements of the same results -------------------------------------

TOP_MOVED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY MOVES DESC, ITEM_KEY) AS INTEGER) AS RANK, ITEM_KEY, MOVES
FROM (SELECT ITEM_KEY, CAST(count(*) AS BIGINT) AS MOVES FROM item_location GROUP BY ITEM_KEY)
ORDER BY MOVES DESC, ITEM_KEY LIMIT 20
"""

MOVES_PER_VISIT_SQL = """
WITH m AS (SELECT ITEM_KEY, count(*) AS n FROM (SELECT DISTINCT ITEM_KEY, STACK, EXEC_TS FROM item_location)
           GROUP BY ITEM_KEY)
SELECT CAST(coalesce(m.n, 0) AS BIGINT) AS MOVES, CAST(count(*) AS BIGINT) AS VISITS
FROM (SELECT DISTINCT ITEM_KEY FROM item) k LEFT JOIN m USING (ITEM_KEY)
GROUP BY 1
"""

STACK_DWELL_SQL = """
WITH m AS (SELECT DISTINCT ITEM_KEY, STACK, EXEC_TS FROM item_location WHERE EXEC_TS IS NOT NULL)
SELECT ITEM_KEY, STACK, EXEC_TS AS FROM_TS, TO_TS,
       CAST(CASE WHEN TO_TS IS NULL THEN NULL ELSE (epoch_us(TO_TS) - epoch_us(EXEC_TS)) // 1000000 END AS BIGINT) AS SECONDS
FROM (SELECT *, lead(EXEC_TS) OVER (PARTITION BY ITEM_KEY ORDER BY EXEC_TS, STACK NULLS FIRST) AS TO_TS FROM m)
"""

YARD_OCCUPANCY_SQL = """
SELECT CAST(d.DAY AS DATE) AS DAY, CAST(count(DISTINCT i.ITEM_KEY) AS BIGINT) AS CONTAINERS
FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 DAY) d(DAY)
LEFT JOIN item i ON i.ARR_TS IS NOT NULL AND i.ARR_TS < d.DAY + INTERVAL 1 DAY
  AND (i.DEP_TS IS NULL OR i.DEP_TS >= d.DAY + INTERVAL 1 DAY)
GROUP BY d.DAY
"""

STACK_MONTHLY_SQL = """
SELECT strftime(EXEC_TS, '%Y%m') AS MONTH_ID, regexp_replace(STACK, '^\\s+|\\s+$', '', 'g') AS STACK,
       CAST(count(DISTINCT (ITEM_KEY, EXEC_TS)) AS BIGINT) AS MOVES,
       CAST(count(DISTINCT ITEM_KEY) AS BIGINT) AS CONTAINERS
FROM item_location WHERE EXEC_TS IS NOT NULL AND STACK IS NOT NULL GROUP BY 1, 2
"""

MOVES_OUTSIDE_SQL = """
WITH w AS (SELECT ITEM_KEY, min(ARR_TS) AS s, max(DEP_TS) AS e FROM item GROUP BY ITEM_KEY HAVING min(ARR_TS) IS NOT NULL),
m AS (SELECT DISTINCT ITEM_KEY, STACK, EXEC_TS FROM item_location WHERE EXEC_TS IS NOT NULL)
SELECT m.ITEM_KEY, m.STACK, m.EXEC_TS,
       CASE WHEN m.EXEC_TS < w.s THEN 'before' ELSE 'after' END AS SIDE
FROM m JOIN w USING (ITEM_KEY)
WHERE m.EXEC_TS < w.s OR (w.e IS NOT NULL AND m.EXEC_TS > w.e)
"""

UNMATCHED_POSITIONS_SQL = """
SELECT rtrim(g.AREA) AS AREA, rtrim(l.STACK) AS STACK, CAST(count(*) AS BIGINT) AS PAIRS
FROM pregate_transact g JOIN item_location l USING (ITEM_KEY)
WHERE NOT EXISTS (SELECT 1 FROM yard_area y WHERE rtrim(y.AREA) = rtrim(g.AREA) AND rtrim(y.STACK) = rtrim(l.STACK))
GROUP BY 1, 2
"""

AREA_REGION_CONFLICTS_SQL = """
WITH y AS (SELECT regexp_replace(AREA, '^\\s+|\\s+$', '', 'g') AS AREA,
                  regexp_replace(STACK, '^\\s+|\\s+$', '', 'g') AS STACK,
                  regexp_replace(REGION, '^\\s+|\\s+$', '', 'g') AS REGION
           FROM yard_area WHERE REGION IS NOT NULL),
a AS (SELECT AREA, count(DISTINCT REGION) AS REGIONS FROM y GROUP BY AREA HAVING count(DISTINCT REGION) >= 2),
s AS (SELECT AREA, count(*) AS n FROM (SELECT AREA, STACK FROM y WHERE STACK IS NOT NULL GROUP BY AREA, STACK
                                      HAVING count(DISTINCT REGION) >= 2) GROUP BY AREA)
SELECT a.AREA, CAST(a.REGIONS AS BIGINT) AS REGIONS, CAST(coalesce(s.n, 0) AS BIGINT) AS CONFLICTING_STACKS
FROM a LEFT JOIN s USING (AREA)
"""
