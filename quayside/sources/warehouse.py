"""Tables of a warehouse in Spark's catalog.

A warehouse is one schema of the catalog. Every load writes a new Parquet table
and then points the table's name, a view, at it. A load that stops while it
writes therefore leaves the name as it was, and jobs that read it meanwhile see
either the old rows or the new ones. Later sessions find the tables by name if
the catalog outlives the session, as with a metastore. Replaced tables stay
until somebody drops them.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Version:
    """One written load of ``table``, stored as ``name`` in the same schema."""

    table: str
    name: str
    partition_by: tuple[str, ...] = ()


class Warehouse:
    """The catalog's ``schema``, created if it is missing: in ``location``, or
    else where the session keeps its tables."""

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        self.spark, self.schema = spark, schema
        place = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`{place}")

    def name_of(self, table: str) -> str:
        """The full name of ``table``; catalogs take letters, digits and
        underscores, so other signs become underscores."""
        return f"`{self.schema}`.`{re.sub(r'[^0-9A-Za-z_]', '_', table)}`"

    # -- writing -----------------------------------------------------------

    def write_version(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> Version:
        """Write ``df`` as a load of ``table`` that the name does not show yet."""
        version = Version(table, f"{table}__{uuid.uuid4().hex}", tuple(partition_by))
        writer = df.write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.name_of(version.name))
        return version

    def commit(self, versions: list[Version], load_id: str = "") -> None:
        """Point each table's name at its written load, one after the other."""
        for v in versions:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name_of(v.table)} "
                f"TBLPROPERTIES ('version' = '{v.name}', 'partition_by' = '{','.join(v.partition_by)}', 'load_id' = '{load_id}') "
                f"AS SELECT * FROM {self.name_of(v.name)}"
            )

    def publish(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = (), load_id: str = "") -> DataFrame:
        """Replace ``table`` by ``df`` and return the published rows."""
        self.commit([self.write_version(table, df, partition_by)], load_id)
        return self.read(table)

    def merge_versions(self, old: str, new: Version, keys: tuple[str, ...], touched: Version) -> Version:
        """A load that shows the rows of ``new`` and, from the files they have,
        those of ``old`` whose ``keys`` are not in ``touched``. It is a view, so
        each merge adds a level that the next whole load removes."""
        joint = Version(new.table, f"{new.table}__{uuid.uuid4().hex}", new.partition_by)
        columns = ", ".join(f"`{c}`" for c in self.read_version(new).columns)
        same = " AND ".join(f"t.`{k}` <=> old.`{k}`" for k in keys)
        self.spark.sql(
            f"CREATE VIEW {self.name_of(joint.name)} AS SELECT {columns} FROM {self.name_of(new.name)} UNION ALL "
            f"SELECT {columns} FROM {self.name_of(old)} old WHERE NOT EXISTS (SELECT 1 FROM {self.name_of(touched.name)} t WHERE {same})"
        )
        return joint

    def replace_partitions(self, table: str, df: DataFrame) -> DataFrame:
        """Replace exactly the partitions of ``table`` that ``df`` has rows for."""
        properties = self._properties(table)
        keys = tuple(filter(None, properties.get("partition_by", "").split(",")))
        if not keys:
            raise ValueError(f"{table} is not a published partitioned table")
        new = self.write_version(table, df, keys)
        self.commit([self.merge_versions(properties["version"], new, keys, touched=new)])
        return self.read(table)

    # -- reading -----------------------------------------------------------

    def _properties(self, table: str) -> dict[str, str]:
        if not self.exists(table):
            return {}
        return {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name_of(table)}").collect()}

    def load_id(self, table: str) -> str | None:
        """What the load that published ``table`` last called itself."""
        return self._properties(table).get("load_id")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name_of(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name_of(table))

    def read_version(self, version: Version) -> DataFrame:
        """The rows of a written load, published or not."""
        return self.spark.table(self.name_of(version.name))
