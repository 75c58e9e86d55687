"""The event star schema: d_location (one surrogate id per yard stack
record), d_date (the months of every year with an event) and f_transact
(monthly counts and dwell seconds per stack, direction, length and class).

The three tables are written as new versions, audited (dimension keys
unique and present, every fact key found in its dimension) and published
together only when the audit passes. Reruns replace the tables, and stack
ids stay stable because existing stacks keep their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import compared_by, strip_ws
from quayside.functions.time import month_id
from quayside.operators.audits import duplicate_keys, missing_parents
from quayside.operators.dimensions import merge_numbered, number_rows, twelve_months
from quayside.operators.skew import spread
from quayside.plans.common import open_run, read_terminal
from quayside.plans.events import gate_event_counts
from quayside.sources.terminal import Terminal
from quayside.sources.warehouse import Version, Warehouse

STACK_KEY = ["AREA", "STACK", "REGION"]
D_LOCATION_COLUMNS = ["LOC_ID", "STACK", "AREA", "REGION"]
F_TRANSACT_COLUMNS = ["DATE_ID", "LOC_ID", "R_D", "LENGTH", "ITEM_TYPE", "QUANTITY", "SUM_DURATION"]


class AuditFailed(RuntimeError):
    """The star schema broke a key rule; nothing was published."""


def stack_dimension_rows(yard_area: DataFrame) -> DataFrame:
    """One row per distinct (AREA, STACK, REGION), values as stored, numbered
    1, 2, ... by AREA, STACK, REGION (code point order, NULL first). The
    yard layout is bounded by the terminal, not by the data volume."""
    triples = yard_area.select(*STACK_KEY).distinct()
    return number_rows(triples, STACK_KEY, "LOC_ID").select(*D_LOCATION_COLUMNS)


def merge_stack_dimension(current: DataFrame, yard_area: DataFrame) -> DataFrame:
    """Load yard records into an existing d_location: known triples keep
    their ids, new ones are numbered after the current maximum."""
    return merge_numbered(current, yard_area, STACK_KEY, "LOC_ID", STACK_KEY).select(*D_LOCATION_COLUMNS)


def calendar_rows(base: DataFrame, item_location: DataFrame) -> DataFrame:
    """d_date: twelve months for each calendar year with an event, that is a
    gate event ``base`` row whose container has a yard move."""
    years = base.select("ITEM_KEY", F.year("EXEC_TS").alias("YEAR")).distinct()
    return twelve_months(years.join(item_location.select("ITEM_KEY").distinct(), "ITEM_KEY", "left_semi"))


def moves_per_stack(item_location: DataFrame) -> DataFrame:
    """Yard moves (MOVES) per ITEM_KEY and stripped STACK. A container with any
    number of moves has at most one row per stack of the yard."""
    moves = item_location.select("ITEM_KEY", strip_ws("STACK").alias("STACK"))
    return spread(moves, "ITEM_KEY", "STACK").groupBy("ITEM_KEY", "STACK").agg(F.count(F.lit(1)).alias("MOVES"))


def total_columns(grain: str = "month") -> list[str]:
    """What the gate events are totalled by: DATE_ID (``yyyyMM`` of EXEC_TS),
    stripped AREA and STACK, R_D, LENGTH and ITEM_TYPE; at the grain "instant"
    the exact EXEC_TS too."""
    if grain not in ("month", "instant"):
        raise ValueError(f"unknown grain {grain!r}")
    return ["DATE_ID", "AREA", "STACK", "R_D", "LENGTH", "ITEM_TYPE"] + (["EXEC_TS"] if grain == "instant" else [])


def event_shares(t: Terminal, grain: str = "month") -> DataFrame:
    """QUANTITY and SUM_DURATION of each container's gate events.

    An event pairs a gate record with a yard move of its container. Both sides
    are counted per container first and the counts multiplied, so the pairs are
    never built."""
    dated = gate_event_counts(t).withColumn("DATE_ID", month_id("EXEC_TS"))
    records = dated.groupBy("ITEM_KEY", *[c for c in total_columns(grain) if c != "STACK"]).agg(
        F.sum("RECORDS").alias("RECORDS"), F.sum(F.col("RECORDS") * F.col("DURATION")).alias("SECONDS")
    )
    return records.join(moves_per_stack(t.item_location), "ITEM_KEY").select(
        "ITEM_KEY", *total_columns(grain), (F.col("RECORDS") * F.col("MOVES")).alias("QUANTITY"),
        (F.col("SECONDS") * F.col("MOVES")).alias("SUM_DURATION"),
    )


def event_totals(shares: DataFrame, grain: str = "month") -> DataFrame:
    """The containers' shares added up."""
    if grain == "instant":  # few events share an instant; f_transact groups by these columns too
        shares = spread(shares, "EXEC_TS", "R_D", "LENGTH", "ITEM_TYPE")
    return shares.groupBy(*total_columns(grain)).agg(F.sum("QUANTITY").alias("QUANTITY"), F.sum("SUM_DURATION").alias("SUM_DURATION"))


def totals_of_events(events: DataFrame) -> DataFrame:
    """The same monthly totals from stg_events rows, where these are at hand."""
    rows = events.select(
        month_id("EXEC_TS").alias("DATE_ID"), strip_ws("AREA").alias("AREA"), strip_ws("STACK").alias("STACK"),
        "R_D", "LENGTH", "ITEM_TYPE", F.lit(1).cast("bigint").alias("QUANTITY"), F.col("DURATION").alias("SUM_DURATION"),
    )
    return event_totals(rows)


def with_location_ids(rows: DataFrame, d_location: DataFrame, collation: str | None = None) -> DataFrame:
    """``rows`` (stripped AREA and STACK) with the LOC_ID of every stack record
    whose stripped AREA and STACK equal theirs, by ``collation`` if one is named;
    unmatched rows drop out and NULL never matches. d_location is the yard
    layout, so it is broadcast."""
    ids = d_location.select("LOC_ID", strip_ws("AREA").alias("_area"), strip_ws("STACK").alias("_stack"))
    same = [compared_by(rows[c], collation) == compared_by(ids[own], collation) for c, own in (("AREA", "_area"), ("STACK", "_stack"))]
    return rows.join(F.broadcast(ids), same).drop("_area", "_stack")


def event_fact_rows(totals: DataFrame, d_location: DataFrame) -> DataFrame:
    """f_transact rows: the event totals per LOC_ID instead of area and stack.
    Sums are equal at both grains."""
    keys = [c for c in totals.columns if c not in ("AREA", "STACK", "QUANTITY", "SUM_DURATION")]
    return with_location_ids(totals, d_location).groupBy(*keys, "LOC_ID").agg(
        F.sum("QUANTITY").cast("bigint").alias("QUANTITY"),
        F.sum("SUM_DURATION").cast("bigint").alias("SUM_DURATION"),
    )


def _check(d_location: DataFrame, d_date: DataFrame, fact: DataFrame) -> list[str]:
    problems = []
    if not duplicate_keys(d_location, ["LOC_ID"]).isEmpty():
        problems.append("d_location LOC_ID is not unique and present")
    if not duplicate_keys(d_date, ["DATE_ID"]).isEmpty():
        problems.append("d_date DATE_ID is not unique and present")
    if not missing_parents(fact, d_location, ["LOC_ID"]).isEmpty():
        problems.append("f_transact LOC_ID missing from d_location")
    if not missing_parents(fact, d_date, ["DATE_ID"]).isEmpty():
        problems.append("f_transact DATE_ID missing from d_date")
    return problems


def write_star_schema(warehouse: Warehouse, totals: DataFrame, yard_area: DataFrame) -> list[Version]:
    """Write and audit the event totals, d_location, d_date and f_transact as
    versions that the caller commits. Raises :class:`AuditFailed` when a key rule
    is broken."""
    if warehouse.exists("d_location"):
        d_location = merge_stack_dimension(warehouse.read("d_location"), yard_area)
    else:
        d_location = stack_dimension_rows(yard_area)
    # The totals are written once; d_date and the fact both read them.
    totals = warehouse.write_version("event_totals", totals)
    location = warehouse.write_version("d_location", d_location)
    years = F.substring("DATE_ID", 1, 4).cast("int").alias("YEAR")
    date = warehouse.write_version("d_date", twelve_months(warehouse.read_version(totals).select(years)))
    fact = warehouse.write_version(
        "f_transact", event_fact_rows(warehouse.read_version(totals), warehouse.read_version(location))
    )
    problems = _check(*[warehouse.read_version(v) for v in (location, date, fact)])
    if problems:
        raise AuditFailed("; ".join(problems))
    return [totals, location, date, fact]


def publish_star_schema(warehouse: Warehouse, t: Terminal, grain: str = "month") -> DataFrame:
    """Publish d_location, d_date and f_transact together, after their audit;
    return the published fact."""
    warehouse.commit(write_star_schema(warehouse, event_totals(event_shares(t, grain), grain), t.yard_area))
    return warehouse.read("f_transact")


# -- jobs --------------------------------------------------------------------

def build_star_schema(spark: SparkSession, source: str, schema: str | None = None) -> DataFrame:
    """Publish the star schema once and return f_transact."""
    warehouse = open_run(spark, "star_schema", schema)
    return publish_star_schema(warehouse, read_terminal(spark, source)).select(*F_TRANSACT_COLUMNS)


def rebuild_star_schema(spark: SparkSession, source: str) -> DataFrame:
    """Publish the star schema twice on the same inputs and return f_transact
    after the second run, which replaces rather than appends."""
    warehouse = open_run(spark, "star_schema_rerun")
    t = read_terminal(spark, source)
    publish_star_schema(warehouse, t)
    return publish_star_schema(warehouse, t).select(*F_TRANSACT_COLUMNS)


def build_event_fact_instant(spark: SparkSession, source: str) -> DataFrame:
    """f_transact at the finer grain of the exact event time."""
    t = read_terminal(spark, source)
    totals = event_totals(event_shares(t, "instant"), "instant")
    fact = event_fact_rows(totals, stack_dimension_rows(t.yard_area))
    return fact.select("EXEC_TS", *F_TRANSACT_COLUMNS)


def build_stack_dimension(spark: SparkSession, source: str, schema: str | None = None) -> DataFrame:
    """Publish d_location from the yard layout."""
    warehouse = open_run(spark, "d_location", schema)
    return warehouse.publish("d_location", stack_dimension_rows(read_terminal(spark, source).yard_area))


def build_calendar_dimension(spark: SparkSession, source: str, schema: str | None = None) -> DataFrame:
    """Publish d_date from the gate events' times."""
    warehouse = open_run(spark, "d_date", schema)
    t = read_terminal(spark, source)
    return warehouse.publish("d_date", calendar_rows(gate_event_counts(t), t.item_location))


def reload_stack_dimension(spark: SparkSession, source: str, first_areas: tuple[str, ...] = ("A", "B")) -> DataFrame:
    """Build d_location from the yard rows whose AREA starts with one of
    ``first_areas``, then load the whole yard layout into it without
    renumbering; return the dimension after the reload."""
    warehouse = open_run(spark, "d_location_incremental")
    yard = read_terminal(spark, source).yard_area
    starts = None
    for prefix in first_areas:
        c = F.col("AREA").startswith(prefix)
        starts = c if starts is None else (starts | c)
    warehouse.publish("d_location", stack_dimension_rows(yard.filter(starts)))
    merged = merge_stack_dimension(warehouse.read("d_location"), yard)
    return warehouse.publish("d_location", merged)


# -- DuckDB statements of the same results -------------------------------------

D_LOCATION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY AREA ASC NULLS FIRST, STACK ASC NULLS FIRST,
                                REGION ASC NULLS FIRST) AS BIGINT) AS LOC_ID, STACK, AREA, REGION
FROM (SELECT DISTINCT AREA, STACK, REGION FROM yard_area)
"""


def _event_sql():
    from quayside.plans.events import STG_EVENTS_SQL

    return STG_EVENTS_SQL


D_DATE_SQL = f"""
SELECT printf('%04d%02d', y, m) AS DATE_ID, CAST(y AS INTEGER) AS YEAR, CAST(m AS INTEGER) AS MONTH
FROM (SELECT DISTINCT year(EXEC_TS) AS y FROM ({_event_sql()}) WHERE EXEC_TS IS NOT NULL),
     range(1, 13) r(m)
"""

_STRIPPED = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"


def _fact_sql(grain: str) -> str:
    extra = "e.EXEC_TS, " if grain == "instant" else ""
    return f"""
SELECT {extra}strftime(e.EXEC_TS, '%Y%m') AS DATE_ID, d.LOC_ID, e.R_D, e.LENGTH, e.ITEM_TYPE,
       CAST(count(*) AS BIGINT) AS QUANTITY, CAST(sum(e.DURATION) AS BIGINT) AS SUM_DURATION
FROM ({_event_sql()}) e JOIN ({D_LOCATION_SQL}) d
  ON {_STRIPPED.format('e.AREA')} = {_STRIPPED.format('d.AREA')}
 AND {_STRIPPED.format('e.STACK')} = {_STRIPPED.format('d.STACK')}
GROUP BY ALL
"""


F_TRANSACT_SQL = _fact_sql("month")
F_TRANSACT_INSTANT_SQL = _fact_sql("instant")

D_LOCATION_INCREMENTAL_SQL = """
WITH first AS (
  SELECT row_number() OVER (ORDER BY AREA NULLS FIRST, STACK NULLS FIRST, REGION NULLS FIRST) AS LOC_ID,
         AREA, STACK, REGION
  FROM (SELECT DISTINCT AREA, STACK, REGION FROM yard_area WHERE AREA LIKE 'A%' OR AREA LIKE 'B%')
), fresh AS (
  SELECT DISTINCT y.AREA, y.STACK, y.REGION FROM yard_area y
  WHERE NOT EXISTS (SELECT 1 FROM first f WHERE f.AREA IS NOT DISTINCT FROM y.AREA
                    AND f.STACK IS NOT DISTINCT FROM y.STACK AND f.REGION IS NOT DISTINCT FROM y.REGION)
)
SELECT CAST(LOC_ID AS BIGINT), STACK, AREA, REGION FROM first
UNION ALL
SELECT CAST((SELECT max(LOC_ID) FROM first) + row_number() OVER (ORDER BY AREA NULLS FIRST,
       STACK NULLS FIRST, REGION NULLS FIRST) AS BIGINT), STACK, AREA, REGION FROM fresh
"""
