"""The box dimension over three deliveries against plain dictionaries."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.operators.dimensions import number_many_rows
from quayside.plans.boxes import load_boxes
from quayside.plans.common import open_run
from quayside.sources.terminal import Terminal


def plain_boxes(rows, ids):
    boxes = defaultdict(list)
    for r in rows:
        if (r.ITEM_NO or "").strip():
            boxes[r.ITEM_NO.strip()].append(r)
    for number in sorted(boxes.keys() - ids.keys()):
        ids[number] = len(ids) + 1
    out = {}
    for number, own in boxes.items():
        arrivals = [r.ARR_TS for r in own if r.ARR_TS]
        lengths = [(r.ARR_TS, r.LENGTH) for r in own if r.ARR_TS and r.LENGTH is not None]
        out[ids[number]] = (
            number, len({r.ITEM_KEY for r in own}), min(arrivals, default=None), max(arrivals, default=None),
            max(lengths)[1] if lengths else None, len({r.LENGTH for r in own if r.LENGTH is not None}),
        )
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ids_last_over_deliveries(spark, data_root, name):
    item, warehouse, ids = Terminal.read(spark, f"{data_root}/{name}").item, open_run(spark, "boxes"), {}
    for delivery in (item.filter("ARR_TS < TIMESTAMP_NTZ '2022-01-01 00:00:00'"), item, item):
        got = {r[0]: tuple(r)[1:] for r in load_boxes(warehouse, delivery).collect()}
        assert got == plain_boxes(delivery.collect(), ids)


def test_ranges_are_numbered_without_gaps(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"), F.when(F.col("id") % 2 == 0, "x").alias("w")).repartition(7)
    got = number_many_rows(rows, ["w", "v"], "n", start=3).collect()
    want = sorted(((r.w or "", r.v) for r in rows.collect()))
    assert [(r.w or "", r.v) for r in sorted(got, key=lambda r: r.n)] == want and sorted(r.n for r in got) == list(range(3, 5003))
