"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import new_run_folder


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of ``edges`` with the smallest node it is linked to.

    Returns (node, component) for all nodes that have an edge to another
    node. Large-star and small-star steps take turns: each hangs the
    neighbours of a node below the smallest of them, which at least halves
    long chains, so the rounds grow with the logarithm of the longest path.
    The search ends when a round changes nothing. Each round's edges are
    written to the shared folder, which cuts the lineage; minima are combined
    before the shuffle, so a hub with very many neighbours is no hot spot.
    """
    spark = edges.sparkSession
    folder = new_run_folder(spark, "components")

    def stored(df: DataFrame, n: int) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{folder}/{n:03d}")
        df = spark.read.schema(df.schema).parquet(f"{folder}/{n:03d}")
        state = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        return df, tuple(state)

    links = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")
    ).distinct()
    links, state = stored(links, 0)
    n = 0
    while state[0]:
        n += 1
        # Large star: every node hangs its larger neighbours below its smallest one.
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = links.join(least, links.lo == least.u).select("hi", F.col("m").alias("lo")).distinct()
        # Small star: every node hangs its smaller neighbours, and itself, below the smallest.
        root = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(root, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links, now = stored(small.union(root.select("hi", "m")).distinct(), n)
        if now == state:
            break
        state = now
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
