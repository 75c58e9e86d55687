"""Exact deduplication against a persistent digest index.

The index is a Parquet table bucketed and sorted by the SHA-256 digest of the
normalised text (A-Z lower-cased). A new batch is reduced to one row per
digest before anything is shuffled, anti-joined with the index by sort-merge
(the index side keeps its buckets, so it is not shuffled) and the texts not
seen before are appended. Texts themselves never leave the scan.
"""

from __future__ import annotations

from hashlib import sha1

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import id_and_text, read_table, saved
from quayside.session import new_run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.unhex(F.sha2(folded.cast("binary"), 256))


class DigestIndex:
    """Digests of all texts seen so far, stored in `path`.

    Opening a path again, also in a later session, continues its index; the
    number of buckets must then be the same.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.name = f"digest_index_{sha1(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, doc_id BIGINT, copies BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, batch: DataFrame) -> None:
        """Append the texts of `batch` (doc_id, digest) that the index lacks.
        Of equal texts in the batch the largest doc_id stands for all."""
        texts = batch.groupBy("digest").agg(F.max("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
        new = texts.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        new.select("digest", "doc_id", "copies").repartition(self.buckets, "digest").write.insertInto(self.name)


def deduplicate(docs: DataFrame, index_path: str, buckets: int = 64) -> DataFrame:
    """Deduplicate a batch of documents against the index in `index_path` and
    within itself, and add its new texts to the index.

    Returns one row per input row: doc_id, keep_id (the document that stays:
    the indexed one, or of a new text the batch's largest doc_id), group_size
    (the text's rows when it was indexed), kept, and text_sha256. Null texts
    are empty texts. Rows that repeat a doc_id and its text are one document
    and are marked alike. A text without any doc_id keeps none (keep_id null,
    kept false).
    """
    spark = docs.sparkSession
    batch = saved(id_and_text(docs).select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    index = DigestIndex(spark, index_path, buckets)
    index.add(batch)
    found = index.read().select("digest", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    return batch.join(found.hint("merge"), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts in `documents` stays."""
    return deduplicate(read_table(spark, folder, "documents"), new_run_folder(spark, "digest_index"))


def drop_copies(docs: DataFrame, index_path: str) -> DataFrame:
    """`docs`, all columns, without the rows whose text another one keeps. A row
    is known by its doc_id and text, so one that shares only the doc_id stays."""
    dropped = deduplicate(docs, index_path).where("NOT kept AND doc_id IS NOT NULL").select("doc_id", "text_sha256").distinct()
    same = (docs.doc_id == dropped.doc_id) & (F.lower(F.hex(text_digest(docs.text))) == dropped.text_sha256)
    return docs.join(dropped, same, "left_anti")
