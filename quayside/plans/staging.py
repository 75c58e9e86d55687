"""Staging load of the terminal extracts (cleaning, deduplication, and the
all-or-nothing publish of each staging table)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quayside.functions.time import cut_to_seconds
from quayside.operators.audits import observed, width_measures
from quayside.operators.cleaning import drop_legacy_keys, drop_missing, nullify_text_tokens
from quayside.plans.common import open_run, read_terminal, side_by_side
from quayside.schemas import NUMBER_DIGITS, STAGING_NAMES, TERMINAL_SCHEMAS, TEXT_WIDTHS
from quayside.session import new_run_folder
from quayside.sources import csv as csv_io
from quayside.sources.terminal import Terminal
from quayside.sources.warehouse import Warehouse

# Columns that must be present for a row to be staged.
REQUIRED = {
    "item": ["PLACE_OF_DELIVERY", "PLACE_OF_RECEIPT"],
    "pregate_transact": ["RECEIVAL_PLACE", "PLACE_OF_DELIVERY", "R_D", "AREA"],
    "item_location": ["STACK"],
}


def clean_item(item: DataFrame, min_key: int | None = None) -> DataFrame:
    """Timestamps cut to whole seconds, rows without both places dropped,
    then exact repeats collapsed (so records differing only in a fraction of
    a second become one)."""
    cut = item.withColumns({"ARR_TS": cut_to_seconds("ARR_TS"), "DEP_TS": cut_to_seconds("DEP_TS")})
    cut = drop_legacy_keys(drop_missing(cut, REQUIRED["item"]), min_key)
    return cut.dropDuplicates()


def clean_gate_moves(gate: DataFrame, min_key: int | None = None) -> DataFrame:
    """Gate moves with every required field present, exact repeats removed."""
    return drop_legacy_keys(drop_missing(gate, REQUIRED["pregate_transact"]), min_key).dropDuplicates()


def clean_yard_moves(moves: DataFrame, min_key: int | None = None) -> DataFrame:
    """Container and stack of each distinct move that names a stack. Moves
    are distinct on (key, stack, time) before the time is projected away,
    so a container that returns to a stack keeps one row per visit."""
    kept = drop_legacy_keys(drop_missing(moves, REQUIRED["item_location"]), min_key)
    return kept.dropDuplicates(["ITEM_KEY", "STACK", "EXEC_TS"]).select("ITEM_KEY", "STACK")


def clean_distinct(df: DataFrame, min_key: int | None = None, key: str | None = "ITEM_KEY") -> DataFrame:
    if key is not None:
        df = drop_legacy_keys(df, min_key, key)
    return df.dropDuplicates()


def clean_extract(name: str, df: DataFrame, min_key: int | None = None) -> DataFrame:
    """The staging rule for one extract, after mapping null tokens."""
    df = nullify_text_tokens(df)
    if name == "item":
        return clean_item(df, min_key)
    if name == "pregate_transact":
        return clean_gate_moves(df, min_key)
    if name == "item_location":
        return clean_yard_moves(df, min_key)
    if name == "yard_area":
        return clean_distinct(df, None, None)
    return clean_distinct(df, min_key)


def cleaned(t: Terminal, min_key: int | None = None) -> Terminal:
    """All seven extracts as the staging load leaves them. ``item_location``
    keeps only ITEM_KEY and STACK, as its staging table does."""
    return Terminal(**{name: clean_extract(name, df, min_key) for name, df in t.frames().items()})


# -- staging load ------------------------------------------------------------

STATUS_SCHEMA = StructType(
    [
        StructField("TABLE_NAME", StringType(), False),
        StructField("ROWS_READ", LongType(), True),
        StructField("ROWS_LOADED", LongType(), True),
        StructField("STATUS", StringType(), False),
        StructField("ERROR", StringType(), True),
        StructField("COLUMNS_TOO_WIDE", ArrayType(StringType()), True),
    ]
)


def load_staging(
    spark: SparkSession,
    warehouse: Warehouse,
    extracts: dict[str, DataFrame],
    load_id: str,
) -> DataFrame:
    """Publish one staging table per extract, each wholly or not at all.

    Several tables load at a time. One that fails is reported and leaves the
    others alone. Tables this ``load_id`` already published are skipped, so
    running the load again after a stop finishes it without loading any table
    twice; an interrupted table is reloaded from scratch into a new version.

    Rows are counted, and their widths compared with the declared ones, while
    they are written. The load log (load_status) has every run's status rows,
    with the columns that hold values too wide.
    """

    def load(extract: tuple[str, DataFrame]) -> tuple:
        name, df = extract
        table = STAGING_NAMES[name]
        if warehouse.load_id(table) == load_id:
            return table, None, warehouse.read(table).count(), "skipped", None, None
        read, loaded, count = Observation(), Observation(), F.count(F.lit(1)).alias("_rows")
        digits = NUMBER_DIGITS.get(name, {})
        try:
            rows = clean_extract(name, df.observe(read, count))
            widths = {c: n for c, n in TEXT_WIDTHS.get(name, {}).items() if c in rows.columns}
            warehouse.publish(table, rows.observe(loaded, count, *width_measures(widths, digits)), load_id=load_id)
        except Exception as error:  # reported; the other tables go on
            return table, None, None, "failed", str(error), None
        found = observed(loaded)
        rows_loaded = found.pop("_rows", 0)
        return table, observed(read).get("_rows", 0), rows_loaded, "loaded", None, sorted(c for c, width in found.items() if width["ROWS_TOO_WIDE"])

    report = spark.createDataFrame(side_by_side(load, extracts.items()), STATUS_SCHEMA).withColumn("LOAD_ID", F.lit(load_id))
    report.coalesce(1).write.mode("append").saveAsTable(warehouse.name_of("load_status"))
    return report.drop("LOAD_ID")


def write_extract_files(terminal: Terminal, folder: str) -> dict[str, str]:
    """Write each extract as a headed CSV file below ``folder``."""
    paths = {}
    for name, df in terminal.frames().items():
        paths[name] = f"{folder}/{name}"
        csv_io.write_csv(df, paths[name])
    return paths


def read_extract_files(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Read the CSV extracts back with their declared schemas."""
    return {name: csv_io.read_csv(spark, path, TERMINAL_SCHEMAS[name]) for name, path in paths.items()}


def stage_terminal_extracts(spark: SparkSession, source: str, schema: str | None = None) -> DataFrame:
    """Load the seven extracts from CSV files into staging tables and report
    TABLE_NAME, ROWS_READ, ROWS_LOADED per table."""
    warehouse = open_run(spark, "stage_terminal_extracts", schema)
    paths = write_extract_files(read_terminal(spark, source), new_run_folder(spark, "landing"))
    status = load_staging(spark, warehouse, read_extract_files(spark, paths), uuid.uuid4().hex)
    return status.select("TABLE_NAME", "ROWS_READ", "ROWS_LOADED")


# -- the staged tables, for inspection -----------------------------------------

def _staged(spark: SparkSession, source: str, name: str) -> DataFrame:
    warehouse = open_run(spark, f"staged_{name}")
    df = clean_extract(name, read_terminal(spark, source).frames()[name])
    return warehouse.publish(STAGING_NAMES[name], df)


def staged_item(spark: SparkSession, source: str) -> DataFrame:
    """The rows stg_ITEM holds after the staging load."""
    return _staged(spark, source, "item")


def staged_gate_moves(spark: SparkSession, source: str) -> DataFrame:
    """The rows stg_ITEM_PREGATE_TRANSACT holds after the staging load."""
    return _staged(spark, source, "pregate_transact")


def staged_yard_moves(spark: SparkSession, source: str) -> DataFrame:
    """The rows stg_ITEM_LOCATION holds after the staging load."""
    return _staged(spark, source, "item_location")


# DuckDB statements of the staging rules, over the raw extracts as views.
CLEAN_NULL_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN')"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN {CLEAN_NULL_TOKENS} THEN NULL ELSE {c} END AS {c}"


STAGED_ITEM_SQL = f"""
SELECT DISTINCT ITEM_KEY, ITEM_NO, SITE_ID, ARR_BY, ARR_TS, FEL, DEP_TS, DEP_BY, LENGTH,
       PLACE_OF_DELIVERY, PLACE_OF_RECEIPT, ITEM_TYPE, HIST_FLG
FROM (SELECT ITEM_KEY, {_tok('ITEM_NO')}, {_tok('SITE_ID')}, {_tok('ARR_BY')},
             date_trunc('second', ARR_TS) AS ARR_TS, {_tok('FEL')},
             date_trunc('second', DEP_TS) AS DEP_TS, {_tok('DEP_BY')}, LENGTH,
             {_tok('PLACE_OF_DELIVERY')}, {_tok('PLACE_OF_RECEIPT')}, {_tok('ITEM_TYPE')},
             {_tok('HIST_FLG')}
      FROM item)
WHERE PLACE_OF_DELIVERY IS NOT NULL AND PLACE_OF_RECEIPT IS NOT NULL
"""

STAGED_GATE_MOVES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT ITEM_KEY, {_tok('ITEM_NO')}, {_tok('R_D')}, {_tok('AREA')}, {_tok('RECEIVAL_PLACE')},
         {_tok('PLACE_OF_DELIVERY')}, {_tok('FEL')}, {_tok('HIST_FLG')}
  FROM pregate_transact)
WHERE RECEIVAL_PLACE IS NOT NULL AND PLACE_OF_DELIVERY IS NOT NULL AND R_D IS NOT NULL
  AND AREA IS NOT NULL
"""

STAGED_YARD_MOVES_SQL = f"""
SELECT ITEM_KEY, STACK FROM (
  SELECT DISTINCT ITEM_KEY, STACK, EXEC_TS FROM (
    SELECT ITEM_KEY, {_tok('STACK')}, EXEC_TS FROM item_location)
  WHERE STACK IS NOT NULL)
"""


def item_csv_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write the container visits as a headed CSV file and read them back
    with the declared schema; the result equals the input as a bag."""
    path = f"{new_run_folder(spark, 'csv_round_trip')}/item"
    csv_io.write_csv(read_terminal(spark, source).item, path)
    return csv_io.read_csv(spark, path, TERMINAL_SCHEMAS["item"])

ITEM_SQL = "SELECT * FROM item"
