"""Ingestion of .xlsx files: a dictionary workbook declares the tables, and
every delivered workbook of a table is loaded into its typed staging table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.common import open_run, side_by_side
from quayside.plans.dictionary import SPARK_TYPES, Conformed, KeptColumn, TypeRules, catalog, empty_table, publish_conformed, typed_rows
from quayside.sources.warehouse import Warehouse
from quayside.sources.workbook import workbook_file_cells, workbook_file_rows

STAGING_DICTIONARY = "TEMP_DBDesc.xlsx"
WAREHOUSE_DICTIONARY = "DWH_DBDesc.xlsx"

# Columns of the joint listing of the delivered visits, yard moves and layout.
LISTED_TABLES = ("ITEM", "ITEM_LOCATION", "YARD_AREA")
LISTED_COLUMNS = [
    "TABLE_NAME", "FILE_NAME", "ROW_NO", "ITEM_KEY", "ITEM_NO", "SITE_ID", "ARR_TS", "DEP_TS", "LENGTH", "ITEM_TYPE",
    "GROSS_WEIGHT", "REMARKS", "SEAL_NO", "STACK", "EXEC_TS", "AREA", "REGION", "CAPACITY",
]


def declared_tables(files: DataFrame, dictionary: str, types: TypeRules = SPARK_TYPES) -> dict[str, list]:
    """Catalog rows per table that the workbook ``dictionary`` declares, in
    order. Collected to the Spark driver: one row per declared column."""
    tables: dict[str, list] = {}
    cells = workbook_file_cells(files.filter(F.col("FILE_NAME") == dictionary), all_sheets=True)
    for row in catalog(cells, types).orderBy("TABLE_NAME", "ORDINAL").collect():
        tables.setdefault(row.TABLE_NAME, []).append(row)
    return tables


def delivered_rows(files: DataFrame, tables: list[str]) -> DataFrame:
    """Data rows of the files that belong to one of ``tables``, with TABLE_NAME:
    a file's whole name is the table's and '.xlsx', optionally after digits and
    an underscore."""
    stem = F.regexp_extract("FILE_NAME", r"(?s)^(.*)\.xlsx$", 1)
    short = F.regexp_replace(stem, "^[0-9]+_", "")
    table = F.when(stem.isin(tables), stem).when(short.isin(tables), short)
    ours = files.filter(table.isNotNull())
    return workbook_file_rows(ours).withColumn("TABLE_NAME", table)


def ingest_workbook_files(warehouse: Warehouse, files: DataFrame, types: TypeRules = SPARK_TYPES) -> list[str]:
    """Load workbooks given as (FILE_NAME, CONTENT) into one staging table per
    declared table, with the rejected rows and their reason beside it; a table
    without files is created empty, as are those of the warehouse dictionary.
    Staging tables hold FILE_NAME, ROW_NO and all declared columns, in the Spark
    types that the rules ``types`` give. Returns the names of the staging tables."""
    declared = declared_tables(files, STAGING_DICTIONARY, types)
    # Each file is decoded once; every table then reads its own partition.
    rows = warehouse.read_version(
        warehouse.write_version("workbook_rows", delivered_rows(files, list(declared)), ("TABLE_NAME",))
    )

    def load(table: str) -> None:
        declared_columns = declared[table]
        columns = [KeptColumn(c.COLUMN_NAME, c.ORDINAL, c.SPARK_TYPE, c.WIDTH, 0) for c in declared_columns]
        texts = [F.col("VALS")[c.name].alias(f"_raw{i}") for i, c in enumerate(columns)]
        raw = rows.filter(F.col("TABLE_NAME") == table).select("FILE_NAME", "ROW_NO", *texts)
        conformed = Conformed(typed_rows(raw, columns), columns, by_file=True)
        publish_conformed(warehouse, table, conformed.written(warehouse, table))

    side_by_side(load, declared)
    for table, declared_columns in declared_tables(files, WAREHOUSE_DICTIONARY, types).items():
        warehouse.publish(table, empty_table(warehouse.spark, declared_columns))
    return list(declared)


def workbook_ingest_from_files(spark: SparkSession, source: str, schema: str | None = None) -> DataFrame:
    """Ingest the workbooks of the table workbook_files and list the accepted
    visits, yard moves and layout rows; columns of other tables are NULL."""
    warehouse = open_run(spark, "workbook_files", schema)
    ingest_workbook_files(warehouse, spark.read.parquet(f"{source.rstrip('/')}/workbook_files.parquet"))
    parts = [warehouse.read(table).withColumn("TABLE_NAME", F.lit(table)) for table in LISTED_TABLES]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*LISTED_COLUMNS)
