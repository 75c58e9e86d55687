"""Dictionary-driven ingestion of workbooks.

A data-dictionary workbook declares, one sheet per table, each column's name
and source type. Data workbooks hold the rows. Both arrive as cell tables
(one row per non-empty cell, see :mod:`quayside.sources.workbook`). The jobs
here turn the dictionary into a catalog, pair tables with files, reconcile
headers with declared columns, conform each table to its declared types
(rejecting rows whose values do not parse) and publish typed staging tables.

Only the catalog and header rows, whose size is the number of declared
columns, are brought to the Spark driver to generate one ``select`` per
table; all row data stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from quayside.functions.numbers import parse_decimal, parse_integer
from quayside.functions.text import clean_workbook_text, nullify_tokens, underscored
from quayside.functions.time import parse_timestamp, repair_out_of_range
from quayside.plans.common import open_run
from quayside.sources.warehouse import Warehouse

# Header prefixes (lower case) of the dictionary's name and type columns.
NAME_HEADER = "column"
TYPE_HEADER = "data type"
HEADER_ROW = 2

# A pattern for a translated type, and the Spark type that it stands for; $1 is
# the text of the pattern's first group.
TypeRules = Sequence[tuple[str, str]]
SPARK_TYPES: TypeRules = (
    (r"numeric\(([0-9]+),([0-9]+)\)", "decimal($1,$2)"),
    (r"int", "int"),
    (r"number\(([0-9]+)\)", "decimal($1,0)"),
    (r"number", "decimal(38,10)"),
    (r"datetime", "timestamp_ntz"),
    (r"n?(?:var)?char\(\s*[0-9]+\s*\)", "string"),
)

CATALOG_COLUMNS = ["TABLE_NAME", "ORDINAL", "COLUMN_NAME", "DECLARED_TYPE", "SQL_TYPE", "SPARK_TYPE", "WIDTH"]


def sql_type(declared: Column) -> Column:
    """Translate a declared type such as ``VARCHAR2 (20 Byte)``: its name and
    its bracketed arguments are read apart and the column type is put together
    from them. Types without a translation keep their own name."""
    text = F.regexp_replace(F.lower(declared), r" (?=\()|(?<=,) ", "")
    name = F.regexp_extract(text, r"^[^(]*", 0)
    arguments = F.regexp_replace(F.regexp_extract(text, r"\(.*$", 0), r"byte(?=.$)", "")
    numeric = (name == "number") & arguments.rlike(r"^\([0-9]+,[0-9]+\)$")
    whole = (name == "number") & arguments.rlike(r"^\([0-9]\)$")
    return (
        F.when(whole, "int")
        .when(text == "date", "datetime")
        .when(numeric, F.concat(F.lit("numeric"), arguments))
        .when(name == "varchar2", F.concat(F.lit("varchar"), arguments))
        .otherwise(F.concat(name, arguments))
    )


def spark_type(sql: Column, rules: TypeRules = SPARK_TYPES) -> Column:
    """Spark type name of a translated type by the first rule that fits it
    whole, or NULL when none does."""
    whole = [(f"^(?:{pattern})$", name) for pattern, name in rules]
    return F.coalesce(*[F.when(sql.rlike(pattern), F.regexp_replace(sql, pattern, name)) for pattern, name in whole])


def text_width(sql: Column) -> Column:
    pattern = r"^n?(var)?char\(\s*([0-9]+)\s*\)$"
    return F.when(sql.rlike(pattern), F.regexp_extract(sql, pattern, 2).cast("int"))


def catalog(dictionary: DataFrame, types: TypeRules = SPARK_TYPES) -> DataFrame:
    """One row per declared column: TABLE_NAME (sheet), ORDINAL (kept rows
    numbered by sheet row), COLUMN_NAME (spaces as underscores),
    DECLARED_TYPE, SQL_TYPE, SPARK_TYPE and WIDTH. Rules of the caller's own go
    into ``types``, before or after :data:`SPARK_TYPES`."""
    header = dictionary.filter(F.col("ROW_NO") == HEADER_ROW)
    lowered = F.lower(F.col("CELL_TEXT"))
    columns = header.groupBy("SHEET_NAME").agg(
        F.min(F.when(lowered.startswith(NAME_HEADER), F.col("COL_NO"))).alias("_name_col"),
        F.min(F.when(lowered.startswith(TYPE_HEADER), F.col("COL_NO"))).alias("_type_col"),
    )
    body = dictionary.filter(F.col("ROW_NO") > HEADER_ROW).join(F.broadcast(columns), "SHEET_NAME")
    cells = body.groupBy("SHEET_NAME", "ROW_NO").agg(
        F.max(F.when(F.col("COL_NO") == F.col("_name_col"), F.col("CELL_TEXT"))).alias("_name"),
        F.max(F.when(F.col("COL_NO") == F.col("_type_col"), F.col("CELL_TEXT"))).alias("DECLARED_TYPE"),
    ).filter(F.col("_name").isNotNull())
    # A sheet declares one table, so this window holds its declared columns.
    w = Window.partitionBy("SHEET_NAME").orderBy("ROW_NO")
    sql = sql_type(F.col("DECLARED_TYPE"))
    return cells.select(
        F.col("SHEET_NAME").alias("TABLE_NAME"),
        F.row_number().over(w).cast("int").alias("ORDINAL"),
        underscored("_name").alias("COLUMN_NAME"),
        "DECLARED_TYPE",
        sql.alias("SQL_TYPE"),
        spark_type(sql, types).alias("SPARK_TYPE"),
        text_width(sql).alias("WIDTH"),
    )


def unmapped_types(cat: DataFrame) -> DataFrame:
    """Catalog rows whose declared type no rule maps to a Spark type."""
    return cat.filter(F.col("SPARK_TYPE").isNull())


def pairing(dictionary: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per declared table with its data file: a file belongs to
    table T when its whole name is T + '.xlsx', optionally preceded by digits
    and an underscore (case-sensitive). FILE_NAME is NULL when no file or
    several files match; MATCHES counts them."""
    tables = dictionary.select(F.col("SHEET_NAME").alias("TABLE_NAME")).distinct()
    files = cells.select("FILE_NAME").distinct().filter(F.col("FILE_NAME").endswith(".xlsx"))
    stem = F.expr("substring(FILE_NAME, 1, length(FILE_NAME) - 5)")
    candidates = files.select(
        "FILE_NAME",
        F.explode(F.array_distinct(F.array(stem, F.regexp_replace(stem, r"^[0-9]+_", "")))).alias("TABLE_NAME"),
    )
    matched = tables.join(candidates, "TABLE_NAME", "left").groupBy("TABLE_NAME").agg(
        F.count("FILE_NAME").cast("int").alias("MATCHES"), F.min("FILE_NAME").alias("_file")
    )
    return matched.select(
        "TABLE_NAME", F.when(F.col("MATCHES") == 1, F.col("_file")).alias("FILE_NAME"), "MATCHES"
    )


def file_headers(cells: DataFrame) -> DataFrame:
    """(FILE_NAME, COL_NO, HEADER) of each file's header row; when two header
    cells carry the same text, the lower COL_NO keeps it."""
    heads = cells.filter(F.col("ROW_NO") == 1).select("FILE_NAME", "COL_NO", F.col("CELL_TEXT").alias("HEADER"))
    first = heads.groupBy("FILE_NAME", "HEADER").agg(F.min("COL_NO").alias("COL_NO"))
    return first.select("FILE_NAME", "COL_NO", "HEADER")


def reconciliation(cat: DataFrame, pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Declared columns against header cells (spaces as underscores on both
    sides, exact comparison) for each paired table: 'kept', 'missing' or
    'undeclared', with the catalog ORDINAL for declared names."""
    paired = pairs.filter(F.col("FILE_NAME").isNotNull()).select("TABLE_NAME", "FILE_NAME")
    declared = cat.join(paired, "TABLE_NAME").select("TABLE_NAME", "COLUMN_NAME", "ORDINAL", F.lit(True).alias("_d"))
    present = (
        cells.filter(F.col("ROW_NO") == 1)
        .join(paired, "FILE_NAME")
        .select("TABLE_NAME", underscored("CELL_TEXT").alias("COLUMN_NAME"))
        .distinct()
        .withColumn("_p", F.lit(True))
    )
    both = declared.join(present, ["TABLE_NAME", "COLUMN_NAME"], "full")
    status = (
        F.when(F.col("_d") & F.col("_p"), "kept").when(F.col("_d"), "missing").otherwise("undeclared")
    )
    return both.select("TABLE_NAME", "COLUMN_NAME", status.alias("STATUS"), F.col("ORDINAL").cast("int"))


def workbook_rows(cells: DataFrame) -> DataFrame:
    """The data rows of every file as a map from header text to cell text;
    cells under no header are left out."""
    heads = file_headers(cells)
    # Headers are one row of each sheet, so broadcasting them keeps the cells in place.
    data = cells.filter(F.col("ROW_NO") > 1).join(F.broadcast(heads), ["FILE_NAME", "COL_NO"], "left")
    entries = F.collect_list(F.when(F.col("HEADER").isNotNull(), F.struct("HEADER", "CELL_TEXT")))
    return data.groupBy("FILE_NAME", "ROW_NO").agg(F.map_from_entries(entries).alias("VALS"))


# -- conforming one table -------------------------------------------------------

@dataclass(frozen=True)
class KeptColumn:
    name: str
    ordinal: int
    spark_type: str
    width: int | None
    col_no: int


def kept_columns(cat: DataFrame, table: str, file_name: str, cells: DataFrame) -> list[KeptColumn]:
    """Kept columns of ``table`` in catalog order, with their column number
    in ``file_name``. Collected to the Spark driver: one row per column."""
    heads = (
        file_headers(cells.filter(F.col("FILE_NAME") == file_name))
        .select(underscored("HEADER").alias("COLUMN_NAME"), "COL_NO")
        .groupBy("COLUMN_NAME").agg(F.min("COL_NO").alias("COL_NO"))
    )
    rows = (
        cat.filter(F.col("TABLE_NAME") == table)
        .join(heads, "COLUMN_NAME")
        .orderBy("ORDINAL")
        .collect()
    )
    return [KeptColumn(r.COLUMN_NAME, r.ORDINAL, r.SPARK_TYPE, r.WIDTH, r.COL_NO) for r in rows]


def _convert(raw: Column, spark_type_name: str | None) -> Column:
    t = (spark_type_name or "string").lower()
    if t == "string":
        return clean_workbook_text(raw)
    if t == "timestamp_ntz":
        return repair_out_of_range(parse_timestamp(raw))
    if t in ("int", "bigint"):
        return parse_integer(raw, t)
    if t.startswith("decimal"):
        dtype = _parse_datatype_string(t)
        return parse_decimal(raw, dtype.precision, dtype.scale)
    return raw.try_cast(t)


@dataclass(frozen=True)
class Conformed:
    """The typed rows of a table. `by_file` tables name each row's file."""

    typed: DataFrame
    columns: list[KeptColumn]
    by_file: bool = False

    @property
    def accepted(self) -> DataFrame:
        rows = self.typed.filter(F.col("_fail").isNull()).drop("_fail")
        return rows if self.by_file else rows.drop("FILE_NAME")

    @property
    def rejects(self) -> DataFrame:
        return self.typed.filter(F.col("_fail").isNotNull()).select(
            "FILE_NAME", "ROW_NO", F.col("_fail.c").alias("COLUMN_NAME"), F.col("_fail.t").alias("CELL_TEXT")
        )

    def written(self, warehouse: Warehouse, table: str) -> Conformed:
        """The same rows, written once for a job that reads them several times."""
        version = warehouse.write_version(f"{table}_typed", self.typed)
        return replace(self, typed=warehouse.read_version(version))


def conform(cells: DataFrame, file_name: str, columns: list[KeptColumn]) -> Conformed:
    """Rows of ``file_name`` (ROW_NO above 1) as typed columns.

    Absent cells and null tokens are NULL; text is cleaned, timestamps
    parsed by format and repaired when out of range, integers truncated,
    decimals rounded half up. A row with a non-NULL value that does not
    parse is rejected, naming the first such column in catalog order.
    """
    data = cells.filter((F.col("FILE_NAME") == file_name) & (F.col("ROW_NO") > 1))
    raw = data.groupBy("ROW_NO").agg(
        *[F.max(F.when(F.col("COL_NO") == c.col_no, F.col("CELL_TEXT"))).alias(f"_raw{i}") for i, c in enumerate(columns)]
    )
    return Conformed(typed_rows(raw.withColumn("FILE_NAME", F.lit(file_name)), columns), columns)


def typed_rows(raw: DataFrame, columns: list[KeptColumn]) -> DataFrame:
    """FILE_NAME, ROW_NO and the typed columns of ``raw``, whose texts are in
    _raw0, _raw1, ... in the order of ``columns``; _fail holds the name and text
    of the first value that does not parse."""
    values, failures = [], [F.lit(None)]
    for i, c in enumerate(columns):
        stored = F.col(f"_raw{i}")
        text = nullify_tokens(stored)
        value = _convert(text, c.spark_type)
        values.append(value.alias(c.name))
        failures.append(F.when(text.isNotNull() & value.isNull(), F.struct(F.lit(c.name).alias("c"), stored.alias("t"))))
    return raw.select("FILE_NAME", "ROW_NO", *values, F.coalesce(*failures).alias("_fail"))


WIDTHS = "TABLE_NAME string, COLUMN_NAME string, DECLARED_WIDTH int, MAX_LENGTH int, FINAL_WIDTH int"


def widths(table: str, conformed: Conformed) -> DataFrame:
    """Declared and observed widths of the text columns: FINAL_WIDTH is the
    larger of the catalog width and the longest accepted value."""
    text_cols = [c for c in conformed.columns if (c.spark_type or "") == "string"]
    if not text_cols:
        return conformed.typed.sparkSession.createDataFrame([], WIDTHS)
    longest = conformed.accepted.agg(
        *[F.coalesce(F.max(F.char_length(c.name)), F.lit(0)).cast("int").alias(f"_m{i}") for i, c in enumerate(text_cols)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("COLUMN_NAME"),
                F.lit(c.width).cast("int").alias("DECLARED_WIDTH"),
                F.col(f"_m{i}").alias("MAX_LENGTH"),
            )
            for i, c in enumerate(text_cols)
        ]
    )
    out = longest.select(F.explode(rows).alias("r")).select(F.lit(table).alias("TABLE_NAME"), "r.*")
    return out.withColumn("FINAL_WIDTH", F.greatest(F.coalesce("DECLARED_WIDTH", F.lit(0)), F.col("MAX_LENGTH")).cast("int"))


def with_widths(df: DataFrame, final: dict[str, int]) -> DataFrame:
    """Attach each text column's final width as column metadata."""
    return df.select(
        *[F.col(c).alias(c, metadata={"char_width": final[c]}) if c in final else F.col(c) for c in df.columns]
    )


def empty_table(spark: SparkSession, cat_rows) -> DataFrame:
    """An empty DataFrame with a declared table's columns and types."""
    fields = [
        StructField(r.COLUMN_NAME, _parse_datatype_string(r.SPARK_TYPE or "string"), True,
                    {"char_width": r.WIDTH} if r.WIDTH is not None else {})
        for r in cat_rows
    ]
    return spark.createDataFrame([], StructType(fields))


# -- jobs --------------------------------------------------------------------

def _read(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def _inputs(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    return _read(spark, source, "data_dictionary"), _read(spark, source, "workbook_cells")


def dictionary_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Publish the catalog and, beside it, declared types no rule maps."""
    warehouse = open_run(spark, "dictionary_catalog")
    dictionary, _ = _inputs(spark, source)
    cat = warehouse.publish("catalog", catalog(dictionary))
    warehouse.publish("catalog_unmapped_types", unmapped_types(cat))
    return cat.select(*CATALOG_COLUMNS)


def dictionary_file_pairing(spark: SparkSession, source: str) -> DataFrame:
    """Pair declared tables with files; create tables with no file empty and
    report tables with several matching files."""
    warehouse = open_run(spark, "dictionary_file_pairing")
    dictionary, cells = _inputs(spark, source)
    pairs = warehouse.publish("file_pairing", pairing(dictionary, cells))
    warehouse.publish("file_pairing_ambiguous", pairs.filter(F.col("MATCHES") > 1))
    cat_rows = catalog(dictionary).collect()
    for row in pairs.filter(F.col("FILE_NAME").isNull()).collect():
        cols = sorted((r for r in cat_rows if r.TABLE_NAME == row.TABLE_NAME), key=lambda r: r.ORDINAL)
        warehouse.publish(row.TABLE_NAME, empty_table(spark, cols))
    return pairs


def workbook_column_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    dictionary, cells = _inputs(spark, source)
    return reconciliation(catalog(dictionary), pairing(dictionary, cells), cells)


def _conform_file(dictionary: DataFrame, cells: DataFrame, table: str, file_name: str) -> Conformed:
    return conform(cells, file_name, kept_columns(catalog(dictionary), table, file_name, cells))


def _conform_table(spark: SparkSession, source: str, table: str) -> Conformed:
    dictionary, cells = _inputs(spark, source)
    pairs = pairing(dictionary, cells).filter(F.col("TABLE_NAME") == table).collect()
    if not pairs or pairs[0].FILE_NAME is None:
        raise ValueError(f"table {table} has no single data file")
    return _conform_file(dictionary, cells, table, pairs[0].FILE_NAME)


def publish_conformed(warehouse: Warehouse, table: str, conformed: Conformed) -> DataFrame:
    """Publish the rejects (with a REASON) and the staging table with its
    final text widths."""
    types = F.create_map(*[x for c in conformed.columns for x in (F.lit(c.name), F.lit(c.spark_type or "string"))])
    reason = F.concat(F.lit("value of "), F.col("COLUMN_NAME"), F.lit(" does not parse as "), types[F.col("COLUMN_NAME")])
    warehouse.publish(f"{table}_rejects", conformed.rejects.withColumn("REASON", reason))
    final = {r.COLUMN_NAME: r.FINAL_WIDTH for r in widths(table, conformed).collect()}
    return warehouse.publish(table, with_widths(conformed.accepted, final))


def conform_workbook_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    warehouse = open_run(spark, f"conform_{table}")
    return publish_conformed(warehouse, table, _conform_table(spark, source, table).written(warehouse, table))


def conform_workbook_item(spark: SparkSession, source: str) -> DataFrame:
    """The item workbook conformed to the declared ITEM columns."""
    return conform_workbook_table(spark, source, "ITEM")


def conform_workbook_location(spark: SparkSession, source: str) -> DataFrame:
    """The yard-move workbook conformed to the declared ITEM_LOCATION columns."""
    return conform_workbook_table(spark, source, "ITEM_LOCATION")


def workbook_rejects(spark: SparkSession, source: str, tables=("ITEM", "ITEM_LOCATION")) -> DataFrame:
    """Rejected data rows of the item and yard-move workbooks."""
    return reduce(DataFrame.unionByName, [_conform_table(spark, source, t).rejects for t in tables])


def workbook_text_widths(spark: SparkSession, source: str) -> DataFrame:
    """Final text widths of every paired table's kept columns; the staging
    tables are created with those widths."""
    warehouse = open_run(spark, "workbook_text_widths")
    dictionary, cells = _inputs(spark, source)
    paired = pairing(dictionary, cells).filter(F.col("FILE_NAME").isNotNull()).collect()
    parts = [spark.createDataFrame([], WIDTHS)]
    for p in paired:
        conformed = _conform_file(dictionary, cells, p.TABLE_NAME, p.FILE_NAME).written(warehouse, p.TABLE_NAME)
        publish_conformed(warehouse, p.TABLE_NAME, conformed)
        parts.append(widths(p.TABLE_NAME, conformed))
    return reduce(DataFrame.unionByName, parts)


def workbook_row_maps(spark: SparkSession, source: str) -> DataFrame:
    return workbook_rows(_read(spark, source, "workbook_cells"))


INGEST_STATUS = "TABLE_NAME string, FILE_NAME string, COLUMNS int, ROWS_ACCEPTED bigint, ROWS_REJECTED bigint"


def ingest_dictionary_workbooks(spark: SparkSession, source: str, schema: str | None = None) -> DataFrame:
    """Ingest every declared table: conform and publish the paired ones with
    their rejects and final widths, create the others empty. One status row
    per declared table."""
    warehouse = open_run(spark, "ingest_dictionary_workbooks", schema)
    dictionary, cells = _inputs(spark, source)
    cat = warehouse.publish("catalog", catalog(dictionary))
    pairs = pairing(dictionary, cells).collect()
    cat_rows = cat.collect()
    status = []
    for p in sorted(pairs, key=lambda r: r.TABLE_NAME):
        declared = sorted((r for r in cat_rows if r.TABLE_NAME == p.TABLE_NAME), key=lambda r: r.ORDINAL)
        if p.FILE_NAME is None:
            warehouse.publish(p.TABLE_NAME, empty_table(spark, declared))
            status.append((p.TABLE_NAME, None, len(declared), 0, 0))
            continue
        cols = kept_columns(cat, p.TABLE_NAME, p.FILE_NAME, cells)
        conformed = conform(cells, p.FILE_NAME, cols).written(warehouse, p.TABLE_NAME)
        table = publish_conformed(warehouse, p.TABLE_NAME, conformed)
        rejected = warehouse.read(f"{p.TABLE_NAME}_rejects").count()
        status.append((p.TABLE_NAME, p.FILE_NAME, len(cols), table.count(), rejected))
    return spark.createDataFrame(status, INGEST_STATUS)
