"""Jobs with many small groups keep their shuffle partitions, however small the
packed rows are."""

import datetime as dt

import pytest

from quayside.operators.skew import spread
from quayside.plans import quality, reports, star, yard
from quayside.plans.events import gate_event_rows
from quayside.schemas import TERMINAL_SCHEMAS
from quayside.sources.terminal import Terminal
from tests.helpers import spark_bag

T0 = dt.datetime(2023, 5, 1, 8)


@pytest.fixture(scope="module")
def terminal(spark, tmp_path_factory):
    """Two made-up visits; the second has repeated rows everywhere and is on two class lists."""
    visit = dict(ITEM_NO="ABCU1234567", SITE_ID="CTL", ARR_BY="T", DEP_BY="T", ARR_TS=T0, DEP_TS=T0 + dt.timedelta(hours=5), FEL="F",
                 LENGTH=20, PLACE_OF_DELIVERY="CTL", PLACE_OF_RECEIPT="KHA", ITEM_TYPE="GP", HIST_FLG="Y")
    gate = dict(ITEM_NO="ABCU1234567", AREA="A01 ", RECEIVAL_PLACE="KHA", PLACE_OF_DELIVERY="CTL", FEL="F", HIST_FLG="Y")
    rows = {
        "item": [visit | {"ITEM_KEY": k} for k in (1, 2, 2)],
        "pregate_transact": [gate | {"ITEM_KEY": k, "R_D": d} for k, d in ((1, "R"), (2, "R"), (2, "D"), (2, "D"))],
        "item_location": [{"ITEM_KEY": k, "STACK": s, "EXEC_TS": T0} for k, s in ((1, "S01"), (2, " S01"), (2, "S02"), (2, "S02"), (2, None))],
        "item_reefer": [{"ITEM_KEY": 2}], "item_oog": [{"ITEM_KEY": 2}], "item_dangerous": [],
        "yard_area": [{"AREA": "A01", "STACK": s, "REGION": "N"} for s in ("S01", "S02")],
    }
    folder = str(tmp_path_factory.mktemp("terminal"))
    for name, schema in TERMINAL_SCHEMAS.items():
        values = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows[name]]
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spread_keeps_its_partitions(spark):
    df = spread(spark.range(100), "id").groupBy("id").count()
    assert plan(df).count("Exchange") == 1
    assert df.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("job", [
    yard.stack_monthly_activity, star.build_event_fact_instant, reports.throughput_report_subtotals,
    lambda spark, folder: quality.repeated_rows(Terminal.read(spark, folder).item),
])
def test_rows_are_dealt_out_before_they_are_grouped(spark, terminal, job):
    assert "REPARTITION_BY_NUM" in plan(job(spark, terminal))


def test_monthly_activity_shuffles_moves_once(spark, terminal):
    df = yard.stack_monthly_activity(spark, terminal)
    assert plan(df).count("Exchange") == 2  # the moves, then one sum for each stack and month
    assert spark_bag(df) == {("202305", "S01", 2, 2): 1, ("202305", "S02", 1, 1): 1}


def test_totals_from_written_events(spark, terminal):
    t = Terminal.read(spark, terminal)
    totals = star.totals_of_events(gate_event_rows(t))
    assert spark_bag(totals) == spark_bag(star.event_totals(star.event_shares(t)))
    assert totals.dtypes == star.event_totals(star.event_shares(t)).dtypes
