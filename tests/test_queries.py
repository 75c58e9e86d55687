"""Every job with a DuckDB statement of its result, compared as bags on the
smallest tables and on the copy with nulls, repeats and repeated keys."""

import os

import pytest

from quayside.plans import events, quality, reports, staging, star, visits, yard
from tests.helpers import assert_same_bag, duck

CASES = [
    (staging.staged_item, staging.STAGED_ITEM_SQL),
    (staging.staged_gate_moves, staging.STAGED_GATE_MOVES_SQL),
    (staging.staged_yard_moves, staging.STAGED_YARD_MOVES_SQL),
    (staging.item_csv_round_trip, staging.ITEM_SQL),
    (events.build_stg_events, events.STG_EVENTS_SQL),
    (events.build_stg_events_rejects, events.STG_EVENTS_REJECTS_SQL),
    (events.build_stg_events_asof, events.STG_EVENTS_ASOF_SQL),
    (star.build_stack_dimension, star.D_LOCATION_SQL),
    (star.build_calendar_dimension, star.D_DATE_SQL),
    (star.build_star_schema, star.F_TRANSACT_SQL),
    (star.rebuild_star_schema, star.F_TRANSACT_SQL),
    (star.build_event_fact_instant, star.F_TRANSACT_INSTANT_SQL),
    (star.reload_stack_dimension, star.D_LOCATION_INCREMENTAL_SQL),
    (yard.top_moved_containers, yard.TOP_MOVED_SQL),
    (yard.moves_per_visit_distribution, yard.MOVES_PER_VISIT_SQL),
    (yard.stack_dwell_segments, yard.STACK_DWELL_SQL),
    (yard.yard_occupancy_daily, yard.YARD_OCCUPANCY_SQL),
    (yard.stack_monthly_activity, yard.STACK_MONTHLY_SQL),
    (yard.moves_outside_visit_window, yard.MOVES_OUTSIDE_SQL),
    (yard.unmatched_yard_positions, yard.UNMATCHED_POSITIONS_SQL),
    (yard.area_region_conflicts, yard.AREA_REGION_CONFLICTS_SQL),
    (visits.monthly_arrival_modes, visits.ARRIVAL_MODES_SQL),
    (visits.dwell_by_cargo_class, visits.DWELL_BY_CLASS_SQL),
    (visits.open_visits_snapshot, visits.OPEN_VISITS_SQL),
    (visits.gate_moves_monthly_by_area, visits.GATE_MONTHS_BY_AREA_SQL),
    (visits.visit_route_matrix, visits.ROUTE_MATRIX_SQL),
    (visits.visit_time_anomalies, visits.VISIT_TIME_ANOMALIES_SQL),
    (visits.legacy_key_report, visits.LEGACY_KEYS_SQL),
    (reports.area_peak_occupancy, reports.PEAK_OCCUPANCY_SQL),
    (quality.column_width_audit, quality.COLUMN_WIDTHS_SQL),
    (quality.orphan_key_audit, quality.ORPHAN_KEYS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    assert_same_bag(job(spark, folder), duck(folder), sql)
