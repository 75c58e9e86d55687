"""Spreadsheet workbooks (.xlsx) as tables.

Spark has no workbook reader, and a workbook is a zip archive that cannot be
split, so each file is one unit of work that an executor decodes, one file at
a time. Sheets are read row by row and handed on in batches, so memory holds a
file's bytes and its shared texts, but never a whole sheet. :func:`read_workbook_cells` gives one row per non-empty cell,
:func:`workbook_file_rows` one row per data row with its values by header.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = "FILE_NAME string, SHEET_NAME string, ROW_NO bigint, COL_NO int, CELL_TEXT string"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
#: Rows or cells that a task hands to Spark at once.
ROWS_AT_ONCE = 10_000
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _elements(archive: zipfile.ZipFile, path: str, parent: str, tag: str) -> Iterator[ElementTree.Element]:
    """Each ``tag`` inside ``parent``, forgotten once the next one is asked for."""
    holder = None
    with archive.open(path) as stream:
        for event, element in ElementTree.iterparse(stream, events=("start", "end")):
            if event == "start":
                if element.tag == f"{{{_NS['m']}}}{parent}":
                    holder = element
            elif element.tag == f"{{{_NS['m']}}}{tag}":
                yield element
                holder.clear()


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _text(node) -> str:
    """The text of a string item, plain or in runs, without phonetic readings."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in node.findall(path, _NS))


# Number formats that show a date or a time without being written in the file.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a number format that are shown as they are, or give colour and locale.
_LITERALS = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.IGNORECASE)


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles whose format shows a date or a time."""
    if "xl/styles.xml" not in archive.namelist():
        return set()
    root = ElementTree.fromstring(archive.read("xl/styles.xml"))
    written = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.findall("m:numFmts/m:numFmt", _NS)}

    def shows_date(number: int) -> bool:
        if number not in written:
            return number in _DATE_FORMATS
        code = _LITERALS.sub("", written[number]).split(";")[0].lower()
        return "general" not in code and any(letter in code for letter in "ymdhs")

    styles = root.findall("m:cellXfs/m:xf", _NS)
    return {i for i, style in enumerate(styles) if shows_date(int(style.get("numFmtId", 0)))}


def _timestamp(serial: float, from_1904: bool) -> str | None:
    """A day number as timestamp text to the nearest second, or None beyond
    the calendar. The 1900 system counts a 29 February 1900 that never was."""
    if from_1904:
        first = dt.datetime(1904, 1, 1)
    else:
        first = dt.datetime(1899, 12, 30) if serial >= 60 else dt.datetime(1899, 12, 31)
    try:
        return (first + dt.timedelta(seconds=round(serial * 86400))).isoformat(" ")
    except OverflowError:
        return None


def _number(text: str) -> str:
    """A stored number without the digits that only binary rounding adds."""
    if text.lstrip("-").isdigit():
        return text
    return repr(float(text))


def decode_workbook(content: bytes, all_sheets: bool = False) -> Iterator[tuple[str, int, int, str]]:
    """(sheet, row, column, text) of the non-empty cells of the first sheet, or
    of every sheet, of one .xlsx file. Cells with a date format give timestamp
    text, formulas their stored result."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = []
        if "xl/sharedStrings.xml" in archive.namelist():
            shared = [_text(si) for si in _elements(archive, "xl/sharedStrings.xml", "sst", "si")]
        dates = _date_styles(archive)
        book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        properties = book.find("m:workbookPr", _NS)
        from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
        links = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in links.findall("p:Relationship", _NS)}

        def value(cell) -> str | None:
            kind, stored = cell.get("t", "n"), cell.findtext("m:v", None, _NS)
            if kind == "inlineStr":
                inline = cell.find("m:is", _NS)
                return None if inline is None else _text(inline)
            if not stored:
                return None
            if kind == "s":
                return shared[int(stored)]
            if kind == "d":
                return dt.datetime.fromisoformat(stored).replace(tzinfo=None).isoformat(" ", "seconds")
            if kind != "n":
                return stored
            shown = _timestamp(float(stored), from_1904) if int(cell.get("s", 0)) in dates else None
            return shown or _number(stored)

        sheets = book.findall("m:sheets/m:sheet", _NS)
        for sheet in sheets if all_sheets else sheets[:1]:
            target = targets[sheet.get(f"{{{_NS['r']}}}id")]
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            row_no = 0
            for row in _elements(archive, path, "sheetData", "row"):
                row_no, col_no = int(row.get("r", row_no + 1)), 0
                for cell in row.iterfind("m:c", _NS):
                    place = _REF.match(cell.get("r", ""))
                    col_no = _column_number(place.group(1)) if place else col_no + 1
                    text = value(cell)
                    if text:
                        yield sheet.get("name"), row_no, col_no, text


def _per_file(decode: Callable[[str, bytes], Iterator[tuple]], columns: list[str]):
    """A function for ``mapInPandas`` over (name, content) that decodes one file
    at a time and hands on ``ROWS_AT_ONCE`` of its rows at a time."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, content in frame.itertuples(index=False):
                rows = decode(name, bytes(content))
                while found := list(islice(rows, ROWS_AT_ONCE)):
                    yield pd.DataFrame(found, columns=columns)

    return batches


def workbook_file_cells(files: DataFrame, all_sheets: bool = False) -> DataFrame:
    """Cells of workbooks given as (FILE_NAME, CONTENT)."""

    def cells(name: str, content: bytes) -> Iterator[tuple]:
        return ((name, *cell) for cell in decode_workbook(content, all_sheets))

    spread = files.select("FILE_NAME", "CONTENT").dropna().repartition("FILE_NAME")
    return spread.mapInPandas(_per_file(cells, [c.split()[0] for c in CELL_SCHEMA.split(", ")]), CELL_SCHEMA)


def workbook_file_rows(files: DataFrame) -> DataFrame:
    """(FILE_NAME, ROW_NO, VALS) of the first sheet's rows below its header row:
    VALS maps each header, spaces as underscores, to the row's text. Of equal
    headers the first column counts; rows without any value are left out."""

    def rows(name: str, content: bytes) -> Iterator[tuple]:
        headers: dict[int, str] = {}
        for row_no, cells in groupby(decode_workbook(content), key=itemgetter(1)):
            if row_no == 1:
                for _, _, col_no, text in cells:
                    header = text.replace(" ", "_")
                    if header not in headers.values():
                        headers[col_no] = header
            else:
                yield name, row_no, {headers[col_no]: text for _, _, col_no, text in cells if col_no in headers}

    spread = files.select("FILE_NAME", "CONTENT").dropna().repartition("FILE_NAME")
    return spread.mapInPandas(_per_file(rows, ["FILE_NAME", "ROW_NO", "VALS"]), "FILE_NAME string, ROW_NO bigint, VALS map<string,string>")


def read_workbook_files(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """The workbooks below ``path`` as (FILE_NAME, CONTENT)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select(F.regexp_extract("path", "[^/]*$", 0).alias("FILE_NAME"), F.col("content").alias("CONTENT"))


def read_workbook_cells(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Cells of the first sheet of every workbook below ``path``."""
    return workbook_file_cells(read_workbook_files(spark, path, pattern))
