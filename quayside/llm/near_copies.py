"""Near copies: texts whose five-word shingles have a high Jaccard similarity.

MinHash banding finds candidates: each text gets several short signatures, and
texts meet where one of them is equal. All signatures have the greatest length
at which a pair at the threshold meets with the wanted recall. Candidates that hang together are then compared by
their exact shingle sets, in blocks, so that a group of any size is split over
tasks. Identical texts are compared once and weighted by their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.hashing import Words, hash_words, mix, slices
from quayside.llm.tables import id_and_text, read_table, saved
from quayside.operators.components import connected_components

SHINGLE = 5
TREES, DEPTH = 16, 8
#: Shingles in one block of a group that is compared exactly.
BLOCK = 1_000_000


def prefix_depth(threshold: float, recall: float) -> int:
    """The greatest length of signatures at which a pair at the threshold has
    an equal one with the wanted probability."""
    for depth in range(DEPTH, 0, -1):
        if 1 - (1 - threshold**depth) ** TREES >= recall:
            return depth
    raise ValueError(f"{TREES} trees cannot reach recall {recall} at similarity {threshold}")


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the text that each belongs to. A text of one
    to four words is one shingle."""
    value, at = words.windows(SHINGLE)
    values, owners = [value], [np.searchsorted(words.first, at, side="right") - 1]
    for k in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == k)
        if len(short):
            value, at = words.windows(k)
            own = np.isin(at, words.first[short])
            values.append(value[own] + np.uint64(k))
            owners.append(np.searchsorted(words.first, at[own], side="right") - 1)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(values)[order], owner[order]


def _sign(depth: int):
    factors = mix(np.arange(1, TREES * depth + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            value, owner = shingles(hash_words(batch.column("text"), fold=True))
            n = batch.num_rows
            size = np.bincount(owner, minlength=n)
            some = np.flatnonzero(size)
            start = (np.cumsum(size) - size)[some]
            content, prefixes = np.zeros(n, np.uint64), np.zeros((n, TREES), np.uint64)
            if len(some):
                content[some] = np.add.reduceat(mix(value), start)
                for tree in range(TREES):
                    node = np.full(len(some), tree, np.uint64)
                    for level in range(depth):
                        node = mix(node + np.minimum.reduceat(value * factors[tree * depth + level], start))
                    prefixes[some, tree] = node
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_hash"), pa.array(content.view(np.int64)), pa.array(size),
                    pa.FixedSizeListArray.from_arrays(prefixes.view(np.int64).ravel(), TREES).cast(pa.list_(pa.int64())),
                ],
                ["doc_id", "text_hash", "content", "size", "prefixes"],
            )

    return sign


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        value, owner = shingles(hash_words(batch.column("text"), fold=True))
        cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        sets = [np.unique(value[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sets, pa.binary())], [*kept, "shingles"])


def _compare(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        """Compare the texts of two blocks of a group, or of one with itself."""
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        seen: dict[int, tuple] = {}
        for row in zip(*(table.column(c).to_pylist() for c in ("rep", "copies", "block", "shingles")), strict=True):
            seen.setdefault(row[0], row)  # repeated rows count once
        rows = sorted(seen.values())
        sets = [np.frombuffer(row[3], np.uint64) for row in rows]
        sizes, block = np.array([len(s) for s in sets]), np.array([row[2] for row in rows])
        reps, copies = np.array([row[0] for row in rows]), np.array([row[1] for row in rows])
        value, owner = np.concatenate(sets), np.repeat(np.arange(len(rows)), sizes)
        order = np.argsort(value, kind="stable")
        value, owner = value[order], owner[order]
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for i, own in enumerate(sets):
            start, end = np.searchsorted(value, own), np.searchsorted(value, own, side="right")
            count = end - start
            at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            shared = np.bincount(owner[at], minlength=len(rows))
            like = shared >= threshold * (sizes + sizes[i] - shared) - 1e-9
            like[: i + 1] = False
            if low != high:
                like &= block != block[i]
            like = np.flatnonzero(like)
            if len(like):
                links[i] += copies[like].sum()
                links[like] += copies[i]
                joined = np.unique(root[np.append(like, i)])
                root[np.isin(root, joined)] = joined[0]
        return pa.table({"rep": reps, "root": reps[root], "links": links})

    return compare


def near_copies(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """Find near copies. Returns one row per input row: doc_id; text_hash, which
    tells the texts of a repeated doc_id apart (xxhash64); class_id, the
    smallest doc_id among the texts linked with this one directly or through
    others; and n_links, the number of other rows whose similarity is at least
    `threshold`, equal texts included. Case of A-Z and white space don't count.
    Texts without words, null ones included, are linked with each other only.
    Rows without a doc_id take the class of an equal text that has one.
    """
    docs = id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    signed = saved(
        docs.mapInArrow(_sign(prefix_depth(threshold, recall)), "doc_id long, text_hash long, content long, size long, prefixes array<long>"),
        "signatures",
    )
    # A text is known by the hash of its shingles (rep), and read from the first row that has it.
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash")))
    texts = saved(
        signed.groupBy("content", "size").agg(first.alias("row"), F.count(F.lit(1)).alias("copies"), F.first("prefixes").alias("prefixes"))
        .withColumn("rep", F.col("content")),
        "texts",
    )
    nodes = texts.where("row IS NOT NULL AND size > 0").select("rep", F.explode("prefixes").alias("prefix"))
    meeting = nodes.groupBy("prefix").agg(F.min("rep").alias("first"), F.max("rep").alias("last")).where("first < last")
    groups = connected_components(nodes.join(meeting, "prefix").select("rep", "first").where("rep <> first"), "rep", "first")

    members = texts.select("rep", "row", "copies", "size").join(groups, F.col("rep") == F.col("node")).drop("node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    same = (docs.doc_id == members.row.doc_id) & (docs.text_hash == members.row.text_hash)
    sets = docs.join(members, same).select("text", "component", "rep", "copies", "blocks", "block").mapInArrow(
        _shingle_sets, "component long, rep long, copies long, blocks int, block int, shingles binary"
    )
    # Every pair of blocks is compared once, and every block with itself.
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "rep", "copies", "block", "shingles",
    )
    found = saved(
        pairs.groupBy("component", "low", "high").applyInArrow(_compare(threshold), "rep long, root long, links long"), "links"
    )
    classes = connected_components(found.select("rep", "root"), "rep", "root")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    texts = (
        texts.drop("prefixes").join(links, "rep", "left").join(classes, F.col("rep") == F.col("node"), "left")
        .select("content", "size", "row.doc_id", F.coalesce("component", "rep").alias("component"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    named = texts.join(texts.groupBy("component").agg(F.min("doc_id").alias("class_id")), "component").drop("doc_id", "component")
    return signed.drop("prefixes").join(named, ["content", "size"]).select("doc_id", "text_hash", "class_id", "n_links")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near copies in all `documents`."""
    return near_copies(read_table(spark, folder, "documents")).drop("text_hash")


def drop_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """`docs`, all columns, with one document of each class: the first. Only the
    texts that are near copies go from a doc_id that stands on several."""
    dropped = near_copies(docs, threshold).where("doc_id <> class_id").select("doc_id", "text_hash").distinct()
    return docs.join(dropped, (docs.doc_id == dropped.doc_id) & (F.xxhash64(docs.text) == dropped.text_hash), "left_anti")
