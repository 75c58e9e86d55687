"""A keyed table kept as a log of micro-batch changes.

Each micro-batch writes its changed rows into a new folder named by its
batch id and a time-ordered attempt id; nothing is overwritten or deleted.
A batch replayed after a restart writes a second attempt, and readers use
only the latest complete attempt of each batch, so the replay replaces its
earlier attempt instead of adding to it (a failed attempt leaves only
Spark's hidden temporary files, which readers skip). Readers then merge the
batches by a rule of their own, such as the best row of each key.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "BATCH_ID"
ATTEMPT = "ATTEMPT"


class ChangeLog:
    """The log in ``path``. A partitioned log needs its ``columns`` (names and
    types), since batches without rows leave no file that would tell them."""

    def __init__(self, spark: SparkSession, path: str, columns: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = columns and f"{columns}, {BATCH} bigint, {ATTEMPT} bigint"

    def write_batch(self, batch: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        """Add a batch. All batches of a log have the same partition columns."""
        attempt = f"{time.time_ns():020d}"
        batch.write.mode("errorifexists").partitionBy(*partition_by).parquet(
            f"{self.path}/{BATCH}={batch_id}/{ATTEMPT}={attempt}"
        )

    def log(self) -> DataFrame:
        """All changes, from the latest attempt of each batch."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        raw = reader.parquet(self.path)
        latest = raw.groupBy(BATCH).agg(F.max(ATTEMPT).alias("_latest"))
        # One row per batch: the log itself stays where it is read.
        kept = raw.join(F.broadcast(latest), BATCH).filter(F.col(ATTEMPT) == F.col("_latest"))
        return kept.drop("_latest", ATTEMPT)
