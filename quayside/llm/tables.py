"""Reading corpus tables, and tables that a job writes for its own use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import new_run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that text operators use; all others stay behind, so
    their names cannot clash with an operator's own."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder below spark.checkpoint.dir and read back:
    its lineage ends there, and no lost executor takes it along."""
    spark = df.sparkSession
    path = f"{new_run_folder(spark, 'llm')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
