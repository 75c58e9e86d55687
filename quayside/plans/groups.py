"""Groups of container-visit records that cannot all be true: the same box
in the yard twice at once, linked transitively (and through shared keys).

Per box, each stay is linked with the earlier stay that ends last, if that
one still lasts when it begins. This connects all stays that overlap directly
or through others, with one link a stay. The links' connected components make
the groups. Arrivals are bucketed by day, so a frequent box is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import strip_ws
from quayside.operators.components import connected_components
from quayside.operators.sequence import with_greatest_before
from quayside.plans.common import read_terminal
from quayside.session import new_run_folder


def stays(item: DataFrame) -> DataFrame:
    """Eligible rows as stays [ARR_TS, END]: END is NULL when open-ended and
    ARR_TS when the departure precedes the arrival."""
    rows = item.filter(F.col("ARR_TS").isNotNull() & F.col("ITEM_NO").isNotNull())
    end = F.when(F.col("DEP_TS").isNull(), F.lit(None)).when(
        F.col("DEP_TS") < F.col("ARR_TS"), F.col("ARR_TS")
    ).otherwise(F.col("DEP_TS"))
    return rows.select("ITEM_KEY", strip_ws("ITEM_NO").alias("BOX"), "ARR_TS", end.alias("END_TS")).distinct()


def overlaps(stay: DataFrame) -> DataFrame:
    """(ITEM_KEY, LINKED_KEY) of each stay: the key of the longest earlier stay
    of the same box, or NULL where none lasts until the arrival. Stays are
    inclusive, so a shared instant counts."""
    # An open stay ends after all others.
    end = F.struct(F.col("END_TS").isNull().alias("OPEN"), "END_TS", "ITEM_KEY")
    last = with_greatest_before(stay, ["BOX"], ["ARR_TS", "ITEM_KEY", "END_TS"], F.to_date("ARR_TS"), end, "LAST")
    lasts = F.col("LAST.OPEN") | (F.col("LAST.END_TS") >= F.col("ARR_TS"))
    return last.select("ITEM_KEY", F.when(lasts, F.col("LAST.ITEM_KEY")).alias("LINKED_KEY"))


def overlapping_groups(item: DataFrame) -> DataFrame:
    """ITEM_KEY, GROUP_KEY (the smallest key of its group) and GROUP_SIZE."""
    spark = item.sparkSession
    path = f"{new_run_folder(spark, 'visit_groups')}/links"
    links = overlaps(stays(item))
    links.write.parquet(path)  # read several times below
    links = spark.read.schema(links.schema).parquet(path)
    components = connected_components(links.dropna(), "ITEM_KEY", "LINKED_KEY")
    keys = links.select("ITEM_KEY").distinct()
    groups = keys.join(components, keys.ITEM_KEY == components.node, "left").select(
        "ITEM_KEY", F.coalesce("component", "ITEM_KEY").alias("GROUP_KEY")
    )
    sizes = groups.groupBy("GROUP_KEY").agg(F.count(F.lit(1)).alias("GROUP_SIZE"))
    return groups.join(sizes, "GROUP_KEY").select("ITEM_KEY", "GROUP_KEY", "GROUP_SIZE")


def overlapping_visit_groups(spark: SparkSession, source: str) -> DataFrame:
    return overlapping_groups(read_terminal(spark, source).item)
