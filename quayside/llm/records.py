"""Token sequences in length-delimited binary records.

Record format, little-endian:

    length    8 bytes  number of payload bytes
    check     4 bytes  masked CRC-32 of the 8 length bytes
    payload            the sequence's ids, 2 bytes each (4 where ids need them)
    check     4 bytes  masked CRC-32 of the payload

A check is masked by rotating it right by 15 bits and adding 0xA282EAD8, so
that checks of data that hold checks stay sound. Where each record lies is
kept in an index table of its own, by which readers fetch records in any
order. Files are written under names of their own by each task attempt; only
those that the index names count, so a lost or repeated task does no harm.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from pyspark.sql.window import Window

from quayside.llm.hashing import slices
from quayside.llm.tables import id_and_text, read_table
from quayside.llm.tokens import tokenizer_path, word_bpe
from quayside.session import new_run_folder

INDEX = "doc_id long, file string, ordinal int, position long, n_tokens long, before long, id_bytes int"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def read_frame(file, position: int) -> bytes:
    """The payload of the record at `position`; ValueError if it is damaged."""
    file.seek(position)
    head = file.read(12)
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError(f"damaged record length at byte {position}")
    size = struct.unpack("<Q", head[:8])[0]
    body = file.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked_crc(body[:size]):
        raise ValueError(f"damaged record at byte {position}")
    return body[:size]


def write_records(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_bytes: int = 2, file_bytes: int = 128 << 20
) -> DataFrame:
    """Encode each text, add `end_id`, and write the sequences to record files
    below `folder`/records in ascending doc_id order, with their index as the
    Parquet table `folder`/index, which is returned. A null text is an empty
    one; documents without an id come first; repeated rows are each written.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_bpe(tokenizer)
        store, root = fs.FileSystem.from_uri(f"{folder}/records")
        store.create_dir(root, recursive=True)
        out, ordinal, position, before, task = None, -1, 0, 0, uuid.uuid4().hex
        try:
            for batch in (part for whole in batches for part in slices(whole, "text")):
                ids, bounds = encoder.encode(batch.column("text"))
                rows = []
                for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                    if out is None or position >= file_bytes:
                        if out is not None:
                            out.close()
                        ordinal, position, before = ordinal + 1, 0, 0
                        name = f"{task}-{ordinal:05d}.rec"
                        out = store.open_output_stream(f"{root}/{name}")
                    record = frame(np.append(ids[a:b], np.uint32(end_id)).astype(f"<u{id_bytes}").tobytes())
                    out.write(record)
                    n = int(b - a) + 1
                    rows.append((doc, name, ordinal, position, n, before, id_bytes))
                    position, before = position + len(record), before + n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(
                        zip(*rows, strict=True),
                        (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32()),
                        strict=True,
                    )],
                    ["doc_id", "file", "ordinal", "position", "n_tokens", "before", "id_bytes"],
                )
        finally:
            if out is not None:
                out.close()

    # Texts are moved before they are encoded: they are smaller than their ids.
    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that rows of an index name, in any selection and
    order. Adds the column `ids` (4-byte little-endian ids as binary)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(f"{folder}/records")
        name, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part, found = batch.slice(start, 1000), []
                columns = (part.column(c).to_pylist() for c in ("file", "position", "id_bytes"))
                for own, position, id_bytes in zip(*columns, strict=True):
                    if own != name:
                        name, file = own, store.open_input_file(f"{root}/{own}")
                    found.append(np.frombuffer(read_frame(file, position), f"<u{id_bytes}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], [*part.schema.names, "ids"])

    return index.mapInArrow(read, StructType([*index.schema.fields, StructField("ids", BinaryType())]))


def with_corpus_start(index: DataFrame) -> DataFrame:
    """Add `start`: the ids of all records before each one, over all files."""
    files = index.groupBy("file").agg(
        F.min("doc_id").alias("first"), F.min("ordinal").alias("ordinal"), F.sum("n_tokens").alias("n")
    )
    # One row for each file.
    order = Window.orderBy(F.col("first").asc_nulls_first(), "ordinal").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("files_before"))
    return index.join(files, "file").withColumn("start", F.col("files_before") + F.col("before")).drop("files_before")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all `documents` as token records, read them back, and report each
    document's place, length and checksum."""
    target = new_run_folder(spark, "token_records")
    docs = read_table(spark, folder, "documents")
    index = write_records(docs, target, tokenizer_path(None, "word_bpe_49k.json"))
    return read_records(with_corpus_start(index), target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
