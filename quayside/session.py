"""Session helpers: where jobs write, and the settings they rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that the jobs are designed around. ``configure`` applies them to a
# session; a cluster deployment would put them in its defaults instead.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Timestamp arithmetic on ``timestamp_ntz`` columns still consults the
    session zone in a few functions; the extracts carry no zone, so evaluate
    them in UTC, where local time and instant agree."""
    if spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC", "GMT", "Z"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder the session names in ``spark.checkpoint.dir``.

    Jobs write their tables and stream checkpoints below it, so every
    executor sees them and lost executors do not lose them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below :func:`shared_root`."""
    return f"{shared_root(spark)}/quayside/{job}/{uuid.uuid4().hex}"
