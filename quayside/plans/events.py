"""Gate events (stg_events): receive and deliver events of full containers
that arrived by truck at our site, one row per cargo-class record, gate move
and yard move, with the dwell in seconds; plus the quarantine of records
that lack a time, and the variant that resolves one stack per event."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import compared_by, strip_ws
from quayside.functions.time import elapsed_seconds
from quayside.operators.asof import next_after
from quayside.operators.skew import salted_join, spread
from quayside.plans.common import open_run, read_terminal
from quayside.sources.terminal import Terminal


@dataclass(frozen=True)
class EventCodes:
    """Codes that select the containers the event job follows."""

    site: str = "CTL"   # our terminal
    truck: str = "T"    # arrived by truck
    closed: str = "Y"   # closed visit record
    full: str = "F"     # full container
    collation: str | None = None  # how codes are compared; None tells case apart


# Cargo-class lists and the class code each contributes; 'G' (general) is
# the class of a container on no list.
CLASS_CODES = (("item_reefer", "R"), ("item_dangerous", "D"), ("item_oog", "O"))
GENERAL_CLASS = "G"

EVENT_COLUMNS = ["ITEM_KEY", "ITEM_NO", "LENGTH", "AREA", "STACK", "R_D", "DURATION", "EXEC_TS", "ITEM_TYPE"]


def followed_items(item: DataFrame, codes: EventCodes = EventCodes()) -> DataFrame:
    """Item rows the job follows; comparisons strip white space and tell case
    apart unless the codes name a collation."""
    wanted = {"SITE_ID": codes.site, "ARR_BY": codes.truck, "HIST_FLG": codes.closed, "FEL": codes.full}
    return item.filter(reduce(Column.__and__, [compared_by(strip_ws(c), codes.collation) == code for c, code in wanted.items()]))


def rejected_items(item: DataFrame, codes: EventCodes = EventCodes()) -> DataFrame:
    """Followed item rows without an arrival or departure time, with REASON;
    repeated rows stay repeated."""
    followed = followed_items(item, codes)
    arr, dep = F.col("ARR_TS").isNull(), F.col("DEP_TS").isNull()
    reason = (
        F.when(arr & dep, "missing ARR_TS and DEP_TS")
        .when(arr, "missing ARR_TS")
        .when(dep, "missing DEP_TS")
    )
    return followed.filter(arr | dep).select("ITEM_KEY", reason.alias("REASON"))


def class_records(t: Terminal) -> DataFrame:
    """(ITEM_KEY, ITEM_TYPE) for every row of the class lists, repeats kept."""
    frames = t.frames()
    parts = [frames[name].select("ITEM_KEY", F.lit(code).alias("ITEM_TYPE")) for name, code in CLASS_CODES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gate_event_base(t: Terminal, codes: EventCodes = EventCodes()) -> DataFrame:
    """Events before the yard move is attached: one row per followed item
    row with both times, class record and gate move (R or D)."""
    items = followed_items(t.item, codes).filter(F.col("ARR_TS").isNotNull() & F.col("DEP_TS").isNotNull())
    items = items.select(
        "ITEM_KEY", "ITEM_NO", "LENGTH", "ARR_TS", "DEP_TS",
        elapsed_seconds("ARR_TS", "DEP_TS").alias("DURATION"),
    )
    classed = items.join(class_records(t), "ITEM_KEY", "left").withColumn(
        "ITEM_TYPE", F.coalesce(F.col("ITEM_TYPE"), F.lit(GENERAL_CLASS))
    )
    gate = t.pregate_transact.select("ITEM_KEY", "AREA", strip_ws("R_D").alias("R_D")).filter(
        F.col("R_D").isin("R", "D")
    )
    events = classed.join(gate, "ITEM_KEY")
    return events.withColumn(
        "EXEC_TS", F.when(F.col("R_D") == "R", F.col("ARR_TS")).otherwise(F.col("DEP_TS"))
    ).drop("ARR_TS", "DEP_TS")


def gate_event_counts(t: Terminal, codes: EventCodes = EventCodes()) -> DataFrame:
    """How many rows :func:`gate_event_base` has (RECORDS) for each ITEM_KEY,
    LENGTH, ITEM_TYPE, DURATION, R_D, stripped AREA and EXEC_TS. Item, class and
    gate rows are counted before they are joined, so a key that holds many of
    each never multiplies them."""
    both_times = F.col("ARR_TS").isNotNull() & F.col("DEP_TS").isNotNull()
    items = spread(followed_items(t.item, codes).filter(both_times), "ITEM_KEY").groupBy("ITEM_KEY", "LENGTH", "ARR_TS", "DEP_TS").agg(F.count(F.lit(1)).alias("_items"))
    classes = class_records(t).groupBy("ITEM_KEY", "ITEM_TYPE").agg(F.count(F.lit(1)).alias("_classes"))
    gate = t.pregate_transact.select("ITEM_KEY", strip_ws("AREA").alias("AREA"), strip_ws("R_D").alias("R_D")).filter(F.col("R_D").isin("R", "D"))
    gate = spread(gate, "ITEM_KEY").groupBy("ITEM_KEY", "AREA", "R_D").agg(F.count(F.lit(1)).alias("_gates"))
    joined = items.join(classes, "ITEM_KEY", "left").join(gate, "ITEM_KEY")
    return joined.select(
        "ITEM_KEY", "LENGTH", F.coalesce("ITEM_TYPE", F.lit(GENERAL_CLASS)).alias("ITEM_TYPE"), elapsed_seconds("ARR_TS", "DEP_TS").alias("DURATION"),
        "R_D", "AREA", F.when(F.col("R_D") == "R", F.col("ARR_TS")).otherwise(F.col("DEP_TS")).alias("EXEC_TS"),
        (F.col("_items") * F.coalesce("_classes", F.lit(1)) * F.col("_gates")).alias("RECORDS"),
    )


def gate_event_rows(t: Terminal, codes: EventCodes = EventCodes()) -> DataFrame:
    """stg_events: every event paired with every yard move of its container
    (moves as stored, NULL stacks included). The yard-move side can hold a
    placeholder key with a large share of all moves, so the join splits hot
    keys; the moves keep their time for it, which tells them apart."""
    base = gate_event_base(t, codes)
    moves = t.item_location.select("ITEM_KEY", "STACK", F.col("EXEC_TS").alias("MOVE_TS"))
    return salted_join(base, moves, ["ITEM_KEY"]).select(*EVENT_COLUMNS)


def first_stack_after(probes: DataFrame, item_location: DataFrame) -> DataFrame:
    """For each distinct (ITEM_KEY, EXEC_TS) probe, the STACK of the earliest
    yard move of the key strictly after EXEC_TS, among moves with a stack and
    a time; ties go to the smallest stack. Probes without such a move have no row."""
    return next_after(probes, item_location, "ITEM_KEY", "EXEC_TS", "STACK", F.to_date("EXEC_TS"))


def gate_event_rows_asof(t: Terminal, codes: EventCodes = EventCodes()) -> DataFrame:
    """stg_events with one stack per event: the first stack the container
    reached after its gate time. Identical events stay separate rows: the
    stack is resolved per distinct (key, time) and joined back."""
    base = gate_event_base(t, codes)
    probes = base.select("ITEM_KEY", "EXEC_TS").distinct()
    stacks = first_stack_after(probes, t.item_location)
    return base.join(stacks, ["ITEM_KEY", "EXEC_TS"], "left").select(*EVENT_COLUMNS)


# -- jobs --------------------------------------------------------------------

def build_stg_events(spark: SparkSession, source: str, schema: str | None = None) -> DataFrame:
    """Publish stg_events and, beside it, the rejected item records."""
    warehouse = open_run(spark, "stg_events", schema)
    t = read_terminal(spark, source)
    events = warehouse.publish("stg_events", gate_event_rows(t))
    warehouse.publish("stg_events_rejects", rejected_items(t.item))
    return events


def build_stg_events_rejects(spark: SparkSession, source: str, schema: str | None = None) -> DataFrame:
    """Publish and return the quarantine of the event job."""
    warehouse = open_run(spark, "stg_events_rejects", schema)
    return warehouse.publish("stg_events_rejects", rejected_items(read_terminal(spark, source).item))


def build_stg_events_asof(spark: SparkSession, source: str, schema: str | None = None) -> DataFrame:
    """Publish stg_events with the first stack after each gate time."""
    warehouse = open_run(spark, "stg_events_asof", schema)
    return warehouse.publish("stg_events", gate_event_rows_asof(read_terminal(spark, source)))


# -- DuckDB statements of the same results -------------------------------------



def _s(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


EVENT_BASE_SQL = f"""
WITH items AS (
  SELECT ITEM_KEY, ITEM_NO, LENGTH, ARR_TS, DEP_TS,
         CAST(trunc(epoch_us(DEP_TS) - epoch_us(ARR_TS)) AS BIGINT) AS DUS
  FROM item
  WHERE {_s('SITE_ID')} = 'CTL' AND {_s('ARR_BY')} = 'T' AND {_s('HIST_FLG')} = 'Y'
    AND {_s('FEL')} = 'F' AND ARR_TS IS NOT NULL AND DEP_TS IS NOT NULL
), classes AS (
  SELECT ITEM_KEY, 'R' AS ITEM_TYPE FROM item_reefer
  UNION ALL SELECT ITEM_KEY, 'D' FROM item_dangerous
  UNION ALL SELECT ITEM_KEY, 'O' FROM item_oog
), classed AS (
  SELECT i.*, coalesce(c.ITEM_TYPE, 'G') AS ITEM_TYPE FROM items i LEFT JOIN classes c USING (ITEM_KEY)
), gate AS (
  SELECT ITEM_KEY, AREA, {_s('R_D')} AS R_D FROM pregate_transact WHERE {_s('R_D')} IN ('R', 'D')
)
SELECT c.ITEM_KEY, c.ITEM_NO, c.LENGTH, g.AREA, g.R_D,
       CAST(CASE WHEN c.DUS >= 0 THEN c.DUS // 1000000 ELSE -((-c.DUS) // 1000000) END AS BIGINT) AS DURATION,
       CASE WHEN g.R_D = 'R' THEN c.ARR_TS ELSE c.DEP_TS END AS EXEC_TS, c.ITEM_TYPE
FROM classed c JOIN gate g USING (ITEM_KEY)
"""

STG_EVENTS_SQL = f"""
SELECT b.ITEM_KEY, b.ITEM_NO, b.LENGTH, b.AREA, l.STACK, b.R_D, b.DURATION, b.EXEC_TS, b.ITEM_TYPE
FROM ({EVENT_BASE_SQL}) b JOIN item_location l USING (ITEM_KEY)
"""

STG_EVENTS_REJECTS_SQL = f"""
SELECT ITEM_KEY,
       CASE WHEN ARR_TS IS NULL AND DEP_TS IS NULL THEN 'missing ARR_TS and DEP_TS'
            WHEN ARR_TS IS NULL THEN 'missing ARR_TS' ELSE 'missing DEP_TS' END AS REASON
FROM item
WHERE {_s('SITE_ID')} = 'CTL' AND {_s('ARR_BY')} = 'T' AND {_s('HIST_FLG')} = 'Y'
  AND {_s('FEL')} = 'F' AND (ARR_TS IS NULL OR DEP_TS IS NULL)
"""

STG_EVENTS_ASOF_SQL = f"""
WITH b AS ({EVENT_BASE_SQL}),
p AS (SELECT DISTINCT ITEM_KEY, EXEC_TS FROM b),
m AS (SELECT DISTINCT ITEM_KEY, EXEC_TS AS MOVE_TS, STACK FROM item_location
      WHERE STACK IS NOT NULL AND EXEC_TS IS NOT NULL),
r AS (SELECT p.ITEM_KEY, p.EXEC_TS, arg_min(m.STACK, (m.MOVE_TS, m.STACK)) AS STACK
      FROM p JOIN m ON p.ITEM_KEY = m.ITEM_KEY AND m.MOVE_TS > p.EXEC_TS
      GROUP BY p.ITEM_KEY, p.EXEC_TS)
SELECT b.ITEM_KEY, b.ITEM_NO, b.LENGTH, b.AREA, r.STACK, b.R_D, b.DURATION, b.EXEC_TS, b.ITEM_TYPE
FROM b LEFT JOIN r USING (ITEM_KEY, EXEC_TS)
"""
