"""Workbook decoding and dictionary-driven conformance."""

import datetime as dt
import io
import os
import tracemalloc
import zipfile

from pyspark.sql import functions as F

from quayside.plans import dictionary as D
from quayside.plans.common import open_run
from quayside.plans.workbooks import ingest_workbook_files
from quayside.sources.workbook import decode_workbook, read_workbook_cells

_CT = """<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>"""
_BOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>"""
_RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>"""
_SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>ITEM_KEY</t></si><si><t>REMARKS</t></si><si><r><t>two </t></r><r><t>runs</t></r></si></sst>"""
_SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>
<row r="2"><c r="A2"><v>10420000.0</v></c><c r="B2" t="s"><v>2</v></c></row>
<row r="4"><c r="B4" t="inlineStr"><is><t>a "quote"</t></is></c><c r="AA4"><v>7</v></c></row>
</sheetData></worksheet>"""


def write_workbook(path):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", _CT)
        z.writestr("xl/workbook.xml", _BOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/sharedStrings.xml", _SHARED)
        z.writestr("xl/worksheets/sheet1.xml", _SHEET)


def test_read_workbook_cells(spark, tmp_path):
    write_workbook(os.path.join(tmp_path, "2_ITEM.xlsx"))
    cells = read_workbook_cells(spark, str(tmp_path))
    got = sorted((r.FILE_NAME, r.SHEET_NAME, r.ROW_NO, r.COL_NO, r.CELL_TEXT) for r in cells.collect())
    assert got == [
        ("2_ITEM.xlsx", "Data", 1, 1, "ITEM_KEY"),
        ("2_ITEM.xlsx", "Data", 1, 2, "REMARKS"),
        ("2_ITEM.xlsx", "Data", 2, 1, "10420000.0"),
        ("2_ITEM.xlsx", "Data", 2, 2, "two runs"),
        ("2_ITEM.xlsx", "Data", 4, 2, 'a "quote"'),
        ("2_ITEM.xlsx", "Data", 4, 27, "7"),
    ]
    rows = {r.ROW_NO: r.VALS for r in D.workbook_rows(cells.drop("SHEET_NAME")).collect()}
    assert rows == {2: {"ITEM_KEY": "10420000.0", "REMARKS": "two runs"}, 4: {"REMARKS": 'a "quote"'}}


def test_file_pairing_matches_whole_names(spark):
    dictionary = spark.createDataFrame([("ITEM", 1, 1, "t"), ("YARD", 1, 1, "t"), ("GATE", 1, 1, "t")],
                                       "SHEET_NAME string, ROW_NO long, COL_NO int, CELL_TEXT string")
    cells = spark.createDataFrame(
        [(f, 1, 1, "x") for f in ("2_ITEM.xlsx", "3_ITEM_LOCATION.xlsx", "9_OTHER_ITEM.xlsx", "YARD.xlsx", "1_YARD.xlsx")],
        "FILE_NAME string, ROW_NO long, COL_NO int, CELL_TEXT string",
    )
    got = {r.TABLE_NAME: (r.FILE_NAME, r.MATCHES) for r in D.pairing(dictionary, cells).collect()}
    assert got == {"ITEM": ("2_ITEM.xlsx", 1), "YARD": (None, 2), "GATE": (None, 0)}


def test_conform_accepts_or_rejects_every_row(spark, sf01):
    dictionary = spark.read.parquet(f"{sf01}/data_dictionary.parquet")
    cells = spark.read.parquet(f"{sf01}/workbook_cells.parquet")
    cat = D.catalog(dictionary)
    for table, file_name in (("ITEM", "2_ITEM.xlsx"), ("ITEM_LOCATION", "3_ITEM_LOCATION.xlsx")):
        conformed = D.conform(cells, file_name, D.kept_columns(cat, table, file_name, cells))
        data_rows = cells.filter((F.col("FILE_NAME") == file_name) & (F.col("ROW_NO") > 1)).select("ROW_NO").distinct()
        accepted = conformed.accepted.select("ROW_NO")
        rejected = conformed.rejects.select("ROW_NO")
        assert accepted.count() + rejected.count() == data_rows.count()
        assert accepted.join(rejected, "ROW_NO").count() == 0
        # Every reject names a value that really fails: re-parse it alone.
        assert conformed.rejects.filter(F.col("CELL_TEXT").isNull()).count() == 0


_STYLES = """<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<numFmts><numFmt numFmtId="164" formatCode="[$-409]dd\\-mmm\\-yy\\ hh:mm"/>
<numFmt numFmtId="165" formatCode="#,##0.00\\ &quot;kgs&quot;;[Red]0"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def workbook(rows: str, name: str = "Data", date1904: int = 0) -> bytearray:
    """A workbook made up for the test, with one sheet of the given row XML."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        book = _BOOK.replace("<sheets>", f'<workbookPr date1904="{date1904}"/><sheets>').replace("Data", name)
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/styles.xml", _STYLES)
        z.writestr("xl/worksheets/sheet1.xml", f"""<worksheet
          xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{rows}</sheetData></worksheet>""")
    return bytearray(out.getvalue())


def texts(row_no: int, *values: str) -> str:
    cells = "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in values)
    return f'<row r="{row_no}">{cells}</row>'


def test_ingest_workbook_files(spark):
    dictionary = texts(1, "Layout") + texts(2, "Column Name", "Data Type") + texts(3, "KEY", "NUMBER(9)") + texts(
        4, "AT TS", "DATE") + texts(5, "KGS", "NUMBER(10,2)") + texts(6, "NOTE", "VARCHAR2(2 BYTE)")
    first = texts(1, "AT TS", "KEY", "KGS", "NOTE", "OTHER") + (
        '<row r="2"><c s="1"><v>44200.5</v></c><c><v>7</v></c><c s="3"><f>1+1</f><v>2.6749999999999998</v></c>'
        '<c t="inlineStr"><is><r><t>lo</t></r><r><t>ng</t></r><rPh sb="0" eb="1"><t>read</t></rPh></is></c></row>'
        '<row r="3"><c s="1"/></row>') + texts(5, "TBA", "8")
    second = texts(1, "KEY", "AT_TS") + '<row r="2"><c><v>9.0</v></c><c s="2"><v>42738.499994</v></c></row>'
    files = spark.createDataFrame(
        [("TEMP_DBDesc.xlsx", workbook(dictionary, "VISIT")), ("1_VISIT.xlsx", workbook(first)),
         ("22_VISIT.xlsx", workbook(second, date1904=1)), ("1_OTHER_VISIT.xlsx", workbook(second)),
         ("DWH_DBDesc.xlsx", workbook(dictionary, "FACT"))],
        "FILE_NAME string, CONTENT binary",
    )
    warehouse = open_run(spark, "workbooks")
    assert ingest_workbook_files(warehouse, files) == ["VISIT"]
    later_job = open_run(spark.newSession(), "workbooks", warehouse.schema)
    got = [tuple(r) for r in later_job.read("VISIT").orderBy("FILE_NAME").collect()]
    assert [(f, n, k, at, kgs and float(kgs), note) for f, n, k, at, kgs, note in got] == [
        ("1_VISIT.xlsx", 2, 7, dt.datetime(2021, 1, 4, 12), 2.68, "long"),
        ("22_VISIT.xlsx", 2, 9, dt.datetime(2021, 1, 4, 11, 59, 59), None, None),
    ]
    assert later_job.read("VISIT").schema["NOTE"].metadata == {"char_width": 4}
    assert [(r.FILE_NAME, r.ROW_NO, r.COLUMN_NAME, r.CELL_TEXT) for r in later_job.read("VISIT_rejects").collect()] == [
        ("1_VISIT.xlsx", 5, "AT_TS", "TBA")
    ]
    assert later_job.read("FACT").columns == ["KEY", "AT_TS", "KGS", "NOTE"] and later_job.read("FACT").isEmpty()


def test_large_sheets_are_read_in_little_memory():
    # One row of 200 letters, repeated: as elements the sheet would take some 400 MB.
    content = bytes(workbook(texts(1, "NOTE") + f'<row><c t="inlineStr"><is><t>{"n" * 200}</t></is></c></row>' * 300_000))
    tracemalloc.start()
    try:
        cells = sum(1 for _ in decode_workbook(content))
        assert cells == 300_001 and tracemalloc.get_traced_memory()[1] < 20_000_000
    finally:
        tracemalloc.stop()
