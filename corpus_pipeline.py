"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where `folder` holds the corpus
tables, and works on all documents that the stage before it kept. Between
stages the documents are written as Parquet and read again, so that a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import exact_dedup, near_copies, packing, repeats, toxicity
from quayside.llm.tables import read_table, saved
from quayside.llm.tokens import tokenizer_path
from quayside.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, by a lexicon learnt from the labelled ones."""
    return toxicity.drop_toxic(docs, toxicity.learnt_from(spark, folder, docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs, new_run_folder(spark, "digest_index"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document holds too."""
    return repeats.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_path(None, "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("repeated_passages", remove_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the table `documents` in `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
