"""A six-container case worked by hand (made up for the test): both pipelines and the as-of stack."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from quayside.plans.events import EventCodes, followed_items, gate_event_base, gate_event_rows, gate_event_rows_asof
from quayside.plans.star import F_TRANSACT_COLUMNS, calendar_rows, event_fact_rows, event_shares, event_totals, stack_dimension_rows, with_location_ids
from quayside.schemas import ITEM, ITEM_LOCATION, KEY_LIST, PREGATE_TRANSACT, YARD_AREA
from quayside.sources.terminal import Terminal


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def terminal(spark):
    items = [
        (9999999, "T", "T", "F", 20, "KHA", "CTL", "GP", "2021-01-06 00:00:00", "2021-01-06 02:00:00"),
        (10000001, "T", "V", "F", 20, "KHA", "CTL", "GP", "2021-01-05 10:59:00", "2021-01-05 11:01:00"),
        (10000002, "T", "V", "F", 40, "KHA", "CTL", "RE", "2021-01-10 08:00:00", "2021-01-11 08:59:00"),
        (10000003, "V", "T", "F", 40, "CTL", "KHA", "GP", "2021-01-31 23:00:00", "2021-02-01 02:00:00"),
        (10000004, "T", "T", "F", 45, "CTL", "KHA", "OT", "2021-02-03 00:00:00", "2021-02-03 05:30:00"),
        (10000005, "T", "T", "E", 20, "KHA", "CTL", "GP", "2021-02-04 00:00:00", "2021-02-04 01:00:00"),
    ]
    item = spark.createDataFrame(
        [(k, f"BOX{k}", "CTL", a, ts(at), f, ts(dp), d, ln, pod, por, it, "Y")
         for k, a, d, f, ln, por, pod, it, at, dp in items],
        ITEM,
    )
    gates = [(9999999, "R", "A01"), (10000001, "R", "A01"), (10000002, "R", "A01"),
             (10000003, "D", "A01"), (10000004, "D", "B02"), (10000005, "R", "C03")]
    pregate = spark.createDataFrame(
        [(k, f"BOX{k}", rd, area, "X", "X", "F", "Y") for k, rd, area in gates], PREGATE_TRANSACT
    )
    moves = [(9999999, "S1", "2021-01-06 00:00:00"), (10000001, "S1", "2021-01-05 10:00:00"),
             (10000001, None, "2021-01-05 11:00:00"), (10000001, "S2", "2021-01-05 11:30:00"),
             (10000002, "S1", "2021-01-10 08:10:00"), (10000003, "S2", "2021-01-31 23:10:00"),
             (10000004, "S1", "2021-02-03 00:10:00"), (10000005, "S1", "2021-02-04 00:10:00")]
    loc = spark.createDataFrame([(k, s, ts(t)) for k, s, t in moves], ITEM_LOCATION)
    yard = spark.createDataFrame(
        [("A01", "S1", "N"), ("A01", "S2", "N"), ("B02", "S1", "S"), ("C03", "S1", None), ("D04", "S1", "S")], YARD_AREA
    )
    keys = lambda ks: spark.createDataFrame([(k,) for k in ks], KEY_LIST)
    return Terminal(item, pregate, loc, keys([10000002]), keys([10000004]), keys([10000002]), yard)


def test_event_star_schema(terminal):
    events = gate_event_rows(terminal)
    assert events.count() == 7
    d_loc = stack_dimension_rows(terminal.yard_area)
    assert [tuple(r) for r in d_loc.orderBy("LOC_ID").collect()] == [
        (1, "S1", "A01", "N"), (2, "S2", "A01", "N"), (3, "S1", "B02", "S"), (4, "S1", "C03", None), (5, "S1", "D04", "S")
    ]
    base, moves = gate_event_base(terminal), terminal.item_location
    assert [r.DATE_ID for r in calendar_rows(base, moves).orderBy("DATE_ID").collect()] == [f"2021{m:02d}" for m in range(1, 13)]
    fact = sorted(tuple(r) for r in event_fact_rows(event_totals(event_shares(terminal)), d_loc)
                  .select(*F_TRANSACT_COLUMNS).collect())
    assert fact == [
        ("202101", 1, "R", 20, "G", 2, 7320),
        ("202101", 1, "R", 40, "D", 1, 89940),
        ("202101", 1, "R", 40, "R", 1, 89940),
        ("202101", 2, "R", 20, "G", 1, 120),
        ("202102", 3, "D", 45, "O", 1, 19800),
    ]


def test_asof_stack(terminal):
    got = {(r.ITEM_KEY, r.ITEM_TYPE): r.STACK for r in gate_event_rows_asof(terminal).collect()}
    assert got[(10000001, "G")] == "S2"
    assert got[(10000002, "R")] == "S1" and got[(10000002, "D")] == "S1"
    assert got[(9999999, "G")] is None
    assert got[(10000004, "O")] is None


def test_codes_compared_by_a_collation(terminal):
    lower = terminal.item.withColumns({"SITE_ID": F.lower("SITE_ID"), "FEL": F.concat(F.lower("FEL"), F.lit("  "))})
    assert followed_items(lower).isEmpty()
    loose = EventCodes(collation="UTF8_LCASE_RTRIM")
    assert followed_items(lower, loose).count() == followed_items(terminal.item).count() > 0
    d_location = stack_dimension_rows(terminal.yard_area)
    places = terminal.yard_area.select(F.lower("AREA").alias("AREA"), F.lower("STACK").alias("STACK"))
    assert with_location_ids(places, d_location).isEmpty()
    assert with_location_ids(places, d_location, "UTF8_LCASE_RTRIM").count() == 5
