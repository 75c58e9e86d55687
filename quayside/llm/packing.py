"""Packing of tokenised documents into sequences of a fixed length.

Minimum bin slack: the sequence to fill next takes the longest piece left, and
a subset-sum over all lengths still available, kept as the bits of one
integer, finds the combination that fills the rest best. Only the number of
pieces of each length matters for that, so the plan is made from a histogram
of at most `capacity` counts, and a combination is used as often as the counts
allow. Each piece then finds its place from its rank among the pieces of its
length, in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.llm.hashing import slices
from quayside.llm.tables import id_and_text, read_table, saved
from quayside.llm.tokens import tokenizer_path, word_bpe

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode each text, add `end_id`, and cut it into pieces of at most
    `capacity` ids. A null text is an empty one, with one piece of one id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_bpe(tokenizer)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids, bounds = encoder.encode(batch.column("text"))
            rows: list[list] = [[], [], [], [], []]
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for k, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    for column, value in zip(rows, (doc, k, start, len(part), zlib.crc32(part)), strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(rows, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return id_and_text(docs).mapInArrow(cut, PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of which lengths fill `room` as far as possible."""
    reach, steps = 1, []
    goal = 1 << room
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not reach & goal:
            copies = min(copies, left)
            steps.append((reach, length, copies))
            reach |= (reach << (length * copies)) & (2 * goal - 1)
            left, copies = left - copies, copies * 2
        if reach & goal:
            break
    total, chosen = reach.bit_length() - 1, {}
    for before, length, copies in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= length * copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place all pieces of a length histogram. Each row says where a run of
    pieces of one length goes: (length, rank of the first, first sequence,
    pieces in each sequence, offset in it, number of pieces)."""
    counts, ranks, plan, sequence = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), [], 0
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        chosen = fullest({k: n for k, n in rest.items() if n}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            plan.append((length, ranks[length], sequence, n, offset, n * times))
            ranks[length] += n * times
            offset += n * length
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each row of `pieces` (doc_id, piece, length, any others), with
    lengths from 1 to `capacity`, a sequence_id and its offset there.
    Sequences have no gaps. An empty table gives an empty one."""
    spark = pieces.sparkSession
    # A length may hold any share of all pieces: rank them in many parts.
    parts = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select(
        "length", "part",
        (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"),
    )
    # At most `capacity` rows reach the driver.
    plan = plan_sequences({r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    table = np.array(sorted(plan), np.int64).reshape(-1, 6)
    ranked = pieces.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ).join(before, ["length", "part"]).withColumn("rank", F.col("rank") - 1 + F.col("before")).drop("before", "part")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ranks stay below 2**50, so length and rank make one sortable key.
        keys = (table[:, 0] << 50) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, sequence, each, offset, _ = table[np.searchsorted(keys, (length << 50) + rank, side="right") - 1].T
            own = {c: batch.column(c) for c in batch.schema.names if c != "rank"}
            own["sequence_id"] = pa.array(sequence + (rank - first) // each)
            own["offset"] = pa.array(offset + (rank - first) % each * length)
            yield pa.RecordBatch.from_pydict(own)

    schema = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Encode, cut and pack documents. Returns a row for each piece: doc_id,
    piece, start, length, ids_crc32, sequence_id and offset."""
    return pack(saved(cut_documents(docs, tokenizer, capacity), "pieces"), capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All `documents` packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path(None, "word_bpe_49k.json"))
