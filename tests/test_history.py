"""The visit history against plain dictionaries, delivery by delivery."""

from datetime import date, datetime

import pytest

from quayside.plans.common import open_run
from quayside.plans.history import as_of, load_extract

A, B, C = datetime(2024, 1, 1), datetime(2024, 1, 2, 3), datetime(2024, 2, 2)
SCHEMA = "ITEM_KEY bigint, HIST_FLG string, ARR_TS timestamp_ntz, DEP_TS timestamp_ntz, CLOSED string"
#: Made-up extracts: repeated keys, missing times and flags, a key that goes and comes back.
EXTRACTS = {
    date(2024, 2, 1): [(1, "N", A, None), (2, " Y ", A, B), (2, "N", B, None), (3, None, None, None), (4, "N", A, None), (None, "Y", A, B)],
    date(2024, 3, 1): [(1, "Y", A, C), (2, "Y", A, B), (3, "N", None, None), (5, "N", B, None), (5, "N", A, None)],
    date(2024, 4, 1): [(1, "N", A, None), (2, "Y", A, B), (2, "Y", B, B), (4, "N", A, None), (5, "N", B, None)],
    date(2024, 5, 1): [],
    date(2024, 6, 1): [(1, "N", A, None), (1, "N", A, None)],
}


def plain_states(rows):
    best = {}
    for key, flag, arrived, left in rows:
        rank = ((flag or "").strip() == "Y", left or datetime.min, arrived or datetime.min)
        if key is not None and (key not in best or rank > best[key][0]):
            best[key] = rank, (rank[0], arrived, left)
    return {key: state for key, (_, state) in best.items()}


def test_history_repeats_every_delivery(spark):
    warehouse, want, in_force = open_run(spark, "visit_history"), [], {}
    for day, rows in EXTRACTS.items():
        extract = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).drop("CLOSED")
        history = load_extract(warehouse, extract, day)
        states = plain_states(rows)
        for key in list(in_force):
            if states.get(key) != in_force[key][1]:
                start, state = in_force.pop(key)
                want.append((key, start, day, *state))
        for key, state in states.items():
            in_force.setdefault(key, (day, state))
    want += [(key, start, None, *state) for key, (start, state) in in_force.items()]
    assert sorted(map(str, map(tuple, history.collect()))) == sorted(map(str, want))
    for day, rows in EXTRACTS.items():
        assert {r[0]: tuple(r)[1:] for r in as_of(history, day).collect()} == plain_states(rows)
    with pytest.raises(ValueError, match="not later"):
        load_extract(warehouse, extract, date(2024, 6, 1))
