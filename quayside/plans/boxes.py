"""The dimension of physical boxes (d_box), which return on many visits.

Boxes are as many as the data makes them, so their ids are given out range by
range. An id once given stays, whatever later deliveries hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import strip_ws
from quayside.operators.audits import duplicate_keys
from quayside.operators.dimensions import number_many_rows
from quayside.plans.star import AuditFailed
from quayside.sources.warehouse import Warehouse

D_BOX_COLUMNS = ["BOX_ID", "ITEM_NO", "VISITS", "FIRST_ARR_TS", "LAST_ARR_TS", "LENGTH", "LENGTHS"]


def box_rows(item: DataFrame) -> DataFrame:
    """What the container visits tell about each box number, white space around
    it aside: visits, first and last arrival, the length at the latest arrival
    (the largest, if several) and the number of different lengths. More than one
    length points to a wrongly keyed number."""
    latest = F.max(F.when(F.col("ARR_TS").isNotNull() & F.col("LENGTH").isNotNull(), F.struct("ARR_TS", "LENGTH")))
    return item.withColumn("ITEM_NO", strip_ws("ITEM_NO")).filter("ITEM_NO <> ''").groupBy("ITEM_NO").agg(
        F.countDistinct("ITEM_KEY").alias("VISITS"), F.min("ARR_TS").alias("FIRST_ARR_TS"), F.max("ARR_TS").alias("LAST_ARR_TS"),
        latest.getField("LENGTH").alias("LENGTH"), F.countDistinct("LENGTH").alias("LENGTHS"),
    )


def load_boxes(warehouse: Warehouse, item: DataFrame) -> DataFrame:
    """Load a delivery of container visits into d_box. Known boxes keep their id
    and get the delivery's figures; new ones are numbered in order of ITEM_NO
    from one above the largest id. Boxes that the delivery lacks stay as they were."""
    found = warehouse.read_version(warehouse.write_version("boxes_found", box_rows(item)))
    if warehouse.exists("d_box"):
        known = warehouse.read("d_box")
        top = known.agg(F.coalesce(F.max("BOX_ID"), F.lit(0))).first()[0]
        new = number_many_rows(found.join(known, "ITEM_NO", "left_anti"), ["ITEM_NO"], "BOX_ID", top + 1)
        parts = new, found.join(known.select("BOX_ID", "ITEM_NO"), "ITEM_NO"), known.join(found, "ITEM_NO", "left_anti")
        rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    else:
        rows = number_many_rows(found, ["ITEM_NO"], "BOX_ID")
    written = warehouse.write_version("d_box", rows.select(*D_BOX_COLUMNS))
    for key in ("BOX_ID", "ITEM_NO"):
        if not duplicate_keys(warehouse.read_version(written), [key]).isEmpty():
            raise AuditFailed(f"d_box {key} is not unique and present")
    warehouse.commit([written])
    return warehouse.read("d_box")
