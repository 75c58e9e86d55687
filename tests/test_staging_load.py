"""The staging load: what it counts, and what a failing table leaves alone."""

from pyspark.sql import functions as F

from quayside.plans.common import open_run
from quayside.plans.staging import clean_extract, load_staging
from quayside.schemas import STAGING_NAMES
from quayside.sources.terminal import Terminal


def test_counts_widths_and_a_failure(spark, sf001):
    extracts = Terminal.read(spark, sf001).frames()
    want = {STAGING_NAMES[n]: (df.count(), clean_extract(n, df).count()) for n, df in extracts.items()}
    broken = F.when(F.col("ITEM_KEY") > 0, F.raise_error(F.lit("stop"))).otherwise(F.col("ITEM_KEY"))
    first = extracts | {
        "item_oog": extracts["item_oog"].withColumn("ITEM_KEY", broken.cast("long")),
        "item_reefer": extracts["item_reefer"].limit(0),
        "yard_area": extracts["yard_area"].withColumn("REGION", F.concat("REGION", F.lit("wide"))),
    }
    warehouse = open_run(spark, "staging")
    status = {r.TABLE_NAME: r for r in load_staging(spark, warehouse, first, "one").collect()}
    for table, counts in want.items():
        r = status[table]
        if table == "stg_ITEM_OOG":
            assert r.STATUS == "failed" and "stop" in r.ERROR and not warehouse.exists(table)
        else:
            assert r.STATUS == "loaded" and (r.ROWS_READ, r.ROWS_LOADED) == ((0, 0) if table == "stg_ITEM_REEFER" else counts)
    assert status["stg_ITEM_YARD_AREA"].COLUMNS_TOO_WIDE == ["REGION"] and "STACK" not in status["stg_ITEM_LOCATION"].COLUMNS_TOO_WIDE

    again = {r.TABLE_NAME: (r.STATUS, r.ROWS_LOADED) for r in load_staging(spark, warehouse, extracts, "one").collect()}
    assert again.pop("stg_ITEM_OOG") == ("loaded", want["stg_ITEM_OOG"][1])
    assert {s for s, _ in again.values()} == {"skipped"}
    assert warehouse.read("load_status").count() == 14
