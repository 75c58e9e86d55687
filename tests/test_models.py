"""Jobs without a SQL statement, checked against brute force or held-out
accuracy."""

import numpy as np
import pandas as pd

from quayside.plans import groups, model, visits
from quayside.schemas import ITEM
from quayside.sources.terminal import Terminal
from quayside.plans.common import open_run


def test_dwell_model_beats_median(spark, sf01):
    t = Terminal.read(spark, sf01)
    pred = model.dwell_predictions(t).toPandas()
    assert pred.ITEM_KEY.is_unique and np.isfinite(pred.PREDICTED_HOURS).all() and (pred.PREDICTED_HOURS >= 0).all()
    closed = model.closed_visits(t.item).select("ITEM_KEY", "LABEL").toPandas()
    held = closed[closed.ITEM_KEY % 10 == 0].merge(pred, on="ITEM_KEY")
    assert len(held) == (closed.ITEM_KEY % 10 == 0).sum()
    median = closed[closed.ITEM_KEY % 10 != 0].LABEL.median()
    err = np.mean(np.abs(np.log1p(held.PREDICTED_HOURS) - np.log1p(held.LABEL)))
    base = np.mean(np.abs(np.log1p(median) - np.log1p(held.LABEL)))
    assert err <= 0.95 * base


def test_overlapping_groups_equal_union_find(spark):
    # Made-up visits: box B1 has a chain of overlaps, B2 an open stay, key 5
    # links two boxes, key 7 departs before it arrives.
    T = pd.Timestamp
    data = [
        (1, "B1", T("2021-01-01"), T("2021-01-03")),
        (2, " B1", T("2021-01-03"), T("2021-01-05")),
        (3, "B1", T("2021-01-04 12:00"), T("2021-01-06")),
        (4, "B1", T("2021-01-07"), T("2021-01-08")),
        (5, "B2", T("2021-02-01"), None),
        (6, "B2", T("2021-03-01"), T("2021-03-02")),
        (5, "B3", T("2021-01-01"), T("2021-01-02")),
        (8, "B3", T("2021-01-02"), T("2021-01-02 01:00")),
        (7, "B4", T("2021-05-02"), T("2021-05-01")),
        (9, "B4", T("2021-05-02"), T("2021-05-03")),
        (10, None, T("2021-05-02"), T("2021-05-03")),
    ]
    rows = [(k, box, "CTL", "T", a.to_pydatetime(), "F", None if d is None else d.to_pydatetime(), "T", 20,
             "CTL", "KHA", "GP", "Y") for k, box, a, d in data]
    item = spark.createDataFrame(rows, ITEM)
    got = {r.ITEM_KEY: (r.GROUP_KEY, r.GROUP_SIZE) for r in groups.overlapping_groups(item).collect()}
    assert got == {
        1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1),
        5: (5, 3), 6: (5, 3), 8: (5, 3),
        7: (7, 2), 9: (7, 2),
    }


def test_random_and_long_groups_equal_plain_search(spark):
    # Made-up visits: a chain of 60 keys over 60 boxes, and random stays of few boxes.
    day, start = pd.Timedelta(days=1), pd.Timestamp("2021-01-01")
    stays = [(1000 + k, f"C{min(k, k + step)}", start, start + day) for k in range(60) for step in (0, -1)]
    rng = np.random.default_rng(7)
    for k in range(300):
        arrival = start + day * int(rng.integers(0, 400)) / 4
        length = int(rng.choice([-1, 0, 1, 2, 9]))
        stays.append((int(rng.integers(0, 280)), f"R{rng.integers(0, 12)}", arrival, None if k % 97 == 0 else arrival + day * length / 4))
    rows = [(k, box, "CTL", "T", a.to_pydatetime(), "F", None if d is None else d.to_pydatetime(), "T", 20,
             "CTL", "KHA", "GP", "Y") for k, box, a, d in stays]

    group = {k: k for k, *_ in stays}
    ends = [pd.Timestamp.max if d is None else max(a, d) for _, _, a, d in stays]
    for i, (key, box, arrival, _) in enumerate(stays):
        for j, (other, other_box, other_arrival, _) in enumerate(stays[:i]):
            if key == other or box == other_box and arrival <= ends[j] and other_arrival <= ends[i]:
                low, high = sorted((group[key], group[other]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.ITEM_KEY: r.GROUP_KEY for r in groups.overlapping_groups(spark.createDataFrame(rows, ITEM)).collect()}
    assert got == group and sum(g == 1000 for g in got.values()) == 60


def test_current_version_is_idempotent(spark, sf01):
    item = Terminal.read(spark, sf01).item
    current = visits.current_versions(item)
    assert current.count() == item.select("ITEM_KEY").distinct().count()
    again = visits.current_versions(current)
    assert current.exceptAll(again).count() == 0 and again.exceptAll(current).count() == 0
    assert current.exceptAll(item).count() == 0


def test_current_version_merges_by_rank(spark):
    # Made-up versions of one visit: departed without a flag, then open.
    T = pd.Timestamp
    row = lambda arr, dep, flag: (1, "B1", "CTL", "T", arr and T(arr).to_pydatetime(), "F",
                                  dep and T(dep).to_pydatetime(), "T", 20, "CTL", "KHA", "GP", flag)
    departed, still_open = row("2021-01-01", "2021-01-02", None), row("2021-01-03", None, "N")
    closed = row("2021-01-01", "2021-01-02", "Y")
    frame = lambda *rows: spark.createDataFrame(list(rows), ITEM)
    assert [tuple(r) for r in visits.current_versions(frame(departed, still_open)).collect()] == [departed]
    warehouse = open_run(spark, "versions")
    visits.merge_current(warehouse, frame(closed))
    visits.merge_current(warehouse, frame(departed, still_open))  # an older batch comes late
    assert [tuple(r) for r in warehouse.read("item_current").collect()] == [closed]


def test_approximate_boxes_near_exact(spark, sf01):
    item = Terminal.read(spark, sf01).item
    got = {r.MONTH_ID: r.BOXES for r in visits.approx_boxes_per_month(item).collect()}
    pdf = item.select("ARR_TS", "ITEM_NO").toPandas().dropna()
    exact = pdf.ITEM_NO.str.strip().groupby(pdf.ARR_TS.map(lambda t: t.strftime("%Y%m"))).nunique().to_dict()
    assert got == exact
