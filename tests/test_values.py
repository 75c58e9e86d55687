"""Reports and workbook jobs compared value by value with plain Python."""

import datetime as dt
import math
import os

import pandas as pd
import pytest

from quayside.plans import dictionary as D
from quayside.plans import quality, visits
from quayside.sources.terminal import Terminal


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def terminal(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return Terminal.read(spark, path)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_profile(terminal):
    want = {}
    for name, df in terminal.frames().items():
        rows = rows_of(df)
        for i, column in enumerate(df.columns):
            values = [r[i] for r in rows]
            padded = sum(isinstance(v, str) and v != v.strip() for v in values)
            want[name, column] = (
                len(rows), values.count(None), len(set(values) - {None}), padded, len(rows) - len(set(rows))
            )
    assert {r[:2]: r[2:] for r in rows_of(quality.profile(terminal))} == want


def test_dwell_quantiles_lie_near_their_rank(terminal):
    visits_of = {}
    for r in terminal.item.collect():
        if r.ARR_TS and r.DEP_TS and r.DEP_TS >= r.ARR_TS:
            visits_of.setdefault(r.ITEM_KEY, set()).add((r.ARR_TS, r.DEP_TS))
    areas = {(r.ITEM_KEY, r.AREA.strip()) for r in terminal.pregate_transact.collect() if r.AREA is not None}
    hours = {}
    for key, area in areas:
        hours.setdefault(area, []).extend((d - a).total_seconds() / 3600 for a, d in visits_of.get(key, ()))
    got = {r.AREA: r for r in visits.dwell_quantiles(terminal.item, terminal.pregate_transact).collect()}
    assert set(got) == {area for area, values in hours.items() if values}
    for area, r in got.items():
        own = pd.Series(sorted(hours[area]))
        assert r.VISITS == len(own)
        for q, value in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            low, high = own.searchsorted(value - 1e-9) + 1, own.searchsorted(value + 1e-9, side="right")
            rank = math.ceil(q * len(own))
            assert low <= high and low - 0.01 * len(own) <= rank <= high + 0.01 * len(own)


def test_box_revisits(terminal):
    def rank(r):
        return (r.HIST_FLG or "").strip() == "Y", r.DEP_TS is not None, r.DEP_TS or dt.datetime.min, r.ARR_TS or dt.datetime.min

    current, tied = {}, set()
    for r in set(terminal.item.collect()):
        best = current.get(r.ITEM_KEY)
        if best is None or rank(r) > rank(best):
            current[r.ITEM_KEY] = r
            tied.discard(r.ITEM_KEY)
        elif rank(r) == rank(best) and r.ITEM_NO != best.ITEM_NO:
            tied.add(r.ITEM_KEY)
    boxes = {}
    for key, r in current.items():
        if r.ARR_TS and r.ITEM_NO is not None:
            boxes.setdefault(r.ITEM_NO.strip(), []).append((r.ARR_TS, key, r.DEP_TS))
    want = {}
    for box, stays in boxes.items():
        stays.sort(key=lambda s: s[:2])
        for (_, key, left), (back, following, _) in zip(stays, stays[1:]):
            want[key] = (box, following, None if left is None else (back - left).total_seconds() / 3600)
    got = {r[0]: r[1:] for r in rows_of(visits.revisit_intervals(terminal.item))}
    if not tied:  # otherwise the choice between equal ranks is free
        assert set(got) == set(want)
    for key, (box, following, gap) in got.items():
        if not tied & {key, following} and key in want and want[key][1] == following:
            assert (box, gap if gap is None else round(gap, 6)) == (want[key][0], want[key][2] and round(want[key][2], 6))


# Made-up dictionary and workbook cells: one table with a file, one without.
DECLARED = [
    ("KEY NO", "NUMBER(9)", "int", "int", None), ("WEIGHT", "NUMBER (10, 2)", "numeric(10,2)", "decimal(10,2)", None),
    ("NOTE", "VARCHAR2 (4 Byte)", "varchar(4 )", "string", 4), ("AT_TS", "Date", "datetime", "timestamp_ntz", None),
    ("LOST", "CHAR(3)", "char(3)", "string", 3), ("ANY", "NUMBER", "number", "decimal(38,10)", None),
]


@pytest.fixture(scope="module")
def workbook_source(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("workbooks")
    sheet = [("VISIT", 1, 1, "Layout"), ("VISIT", 2, 2, "Column Name"), ("VISIT", 2, 3, "Data Type (source)")]
    for i, declared in enumerate(DECLARED):
        sheet += [("VISIT", 3 + 2 * i, 2, declared[0]), ("VISIT", 3 + 2 * i, 3, declared[1])]
    sheet += [("CALL", 2, 1, "Column"), ("CALL", 2, 2, "Data type"), ("CALL", 3, 1, "X"), ("CALL", 3, 2, "NUMBER(12)"),
              ("VISIT", 40, 3, "NUMBER(1)")]
    cells = [
        ["NOTE", "KEY NO", "AT TS", "WEIGHT", "Note", "ANY"],
        ["a  b", "7.0", "2021-03-04 10:22:00", "2.675", "x", "1"],
        ["longer", None, "03/04/2021 10:22", "null", "x", None],
        ["no such number", "seven", "TBA", "1", "x", None],
        ["日本語の文字", "8", None, None, None, "0.5"],
    ]
    spark.createDataFrame(sheet, "SHEET_NAME string, ROW_NO long, COL_NO int, CELL_TEXT string").write.parquet(
        f"{folder}/data_dictionary.parquet")
    spark.createDataFrame(
        [("4_VISIT.xlsx", 1 + 3 * i, j, text) for i, row in enumerate(cells) for j, text in enumerate(row, 1) if text is not None],
        "FILE_NAME string, ROW_NO long, COL_NO int, CELL_TEXT string",
    ).write.parquet(f"{folder}/workbook_cells.parquet")
    return str(folder)


def test_catalog(spark, workbook_source):
    got = sorted(rows_of(D.dictionary_catalog(spark, workbook_source)))
    assert got == [("CALL", 1, "X", "NUMBER(12)", "number(12)", "decimal(12,0)", None)] + [
        ("VISIT", i, name.replace(" ", "_"), declared, sql, kind, width)
        for i, (name, declared, sql, kind, width) in enumerate(DECLARED, 1)
    ]


def test_column_reconciliation(spark, workbook_source):
    assert set(rows_of(D.workbook_column_reconciliation(spark, workbook_source))) == {
        ("VISIT", "KEY_NO", "kept", 1), ("VISIT", "WEIGHT", "kept", 2), ("VISIT", "NOTE", "kept", 3), ("VISIT", "AT_TS", "kept", 4),
        ("VISIT", "LOST", "missing", 5), ("VISIT", "ANY", "kept", 6), ("VISIT", "Note", "undeclared", None),
    }


def test_conformed_values_rejects_and_widths(spark, workbook_source):
    got = sorted(rows_of(D.conform_workbook_table(spark, workbook_source, "VISIT")))
    assert [(n, key, w and str(w), note, at, a and float(a)) for n, key, w, note, at, a in got] == [
        (4, 7, "2.68", "a  b", dt.datetime(2021, 3, 4, 10, 22), 1.0),
        (7, None, None, "longer", dt.datetime(2021, 3, 4, 10, 22), None),
        (13, 8, None, "日本語の文字", None, 0.5),
    ]
    assert rows_of(D.workbook_rejects(spark, workbook_source, ["VISIT"])) == [("4_VISIT.xlsx", 10, "KEY_NO", "seven")]
    assert rows_of(D.workbook_text_widths(spark, workbook_source)) == [("VISIT", "NOTE", 4, 6, 6)]
    status = sorted(rows_of(D.ingest_dictionary_workbooks(spark, workbook_source)))
    assert status == [("CALL", None, 1, 0, 0), ("VISIT", "4_VISIT.xlsx", 5, 3, 1)]
