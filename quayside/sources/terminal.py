"""The terminal extracts as DataFrames.

Extracts are stored one Parquet dataset per table in a folder; readers
project to the declared columns so that extra columns never leak in and
Parquet reads only what a job uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.schemas import TERMINAL_SCHEMAS


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract ``<folder>/<name>.parquet`` with its declared columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = TERMINAL_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Terminal:
    """The seven terminal extracts of one folder."""

    item: DataFrame
    pregate_transact: DataFrame
    item_location: DataFrame
    item_reefer: DataFrame
    item_oog: DataFrame
    item_dangerous: DataFrame
    yard_area: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Terminal":
        return cls(**{name: read_extract(spark, folder, name) for name in TERMINAL_SCHEMAS})

    def replace(self, **frames: DataFrame) -> "Terminal":
        values = {name: getattr(self, name) for name in TERMINAL_SCHEMAS}
        values.update(frames)
        return Terminal(**values)

    def frames(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TERMINAL_SCHEMAS}
