"""Exact top-k search by inner product with bounds from segment statistics.

A vector is cut into segments, of which only the mean and the deviation are
kept. They bound the inner product of two vectors from above, and so their
distance from below: the product of the means is exact, and what is left is at
most the product of the deviations. Bounds are taken on ever finer segments,
and only for candidates that the coarser ones could not rule out; survivors
are scored exactly. Queries and candidates meet in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.llm.tables import read_table

QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
SEGMENTS = (1, 4, 16)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = column.to_pylist()
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _statistics(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means, weighted by the root of the segment's length, and deviations."""
    parts = np.array_split(vectors.astype(np.float64), segments, axis=1)
    means = np.stack([p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1)
    squares = np.stack([(p**2).sum(axis=1) for p in parts], axis=1)
    return means, np.sqrt(np.maximum(squares - means**2, 0))


def _search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """The best k candidates of each query of a block."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and candidates.num_rows:
            width = max(max(map(len, t.column("vector").to_pylist())) for t in (queries, candidates))
            q, c = _matrix(queries.column("vector"), width), _matrix(candidates.column("vector"), width)
            ids = candidates.column("vec_id").to_numpy()
            levels = []
            for n in sorted({min(n, width) for n in SEGMENTS if width}):
                levels.append((np.hstack(_statistics(q, n)), np.hstack(_statistics(c, n))))
            slack = 1e-9 * np.linalg.norm(q.astype(float), axis=1) * np.linalg.norm(c.astype(float), axis=1).max() + 1e-6
            for i, own in enumerate(queries.column("vec_id").to_pylist()):
                alive = np.flatnonzero(ids != own)
                least = None
                for query_level, candidate_level in levels:
                    if len(alive) <= k:
                        break
                    bound = candidate_level[alive] @ query_level[i]
                    # Exact scores of the most promising give a score to beat.
                    top = alive[np.argpartition(-bound, k - 1)[:k]]
                    beat = int((c[top] @ q[i]).min())
                    least = beat if least is None else max(least, beat)
                    alive = alive[bound + slack[i] >= least]
                score = c[alive] @ q[i]
                best = np.lexsort((ids[alive], -score))[:k]
                found.append((np.full(len(best), own), ids[alive][best], score[best]))
        query, vector, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else ([], [], [])
        return pa.table({n: pa.array(x, pa.int64()) for n, x in (("query_id", query), ("vec_id", vector), ("score", score))})

    return search


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of `vectors` with the highest inner product for each row of
    `queries`; both have vec_id and vector (an array of whole numbers). A row
    never matches its own vec_id. Ties go to the smaller vec_id. Missing
    components of shorter vectors count as 0. Returns query_id, rank from 1,
    vec_id and score; rows with a null id or vector take no part. Products must
    fit into 63 bits."""
    queries, vectors = (
        df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
        .where("vec_id IS NOT NULL AND vector IS NOT NULL") for df in (queries, vectors)
    )
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    parts = max(1, -(-vectors.count() // CANDIDATE_BLOCK))

    def number(name: str, n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    def own(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    left = queries.select("vec_id", "vector", own(query_blocks).alias("block"), number("part", parts))
    right = vectors.select("vec_id", "vector", own(parts).alias("part"), number("block", query_blocks))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
        _search(k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Embeddings as whole numbers: floor(scale * x) for each component x.
    Vectors that are null, or hold null or non-finite components, are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector of `embeddings`."""
    vectors = scaled(read_table(spark, folder, "embeddings"))
    return top_matches(vectors.where("vec_id % 100 = 0"), vectors)
