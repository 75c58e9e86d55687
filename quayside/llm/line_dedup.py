"""Removal of lines that a document shares with an earlier one.

Documents overlap where they share a line. Each shared line and each shared
two in a row link a document with the first one that holds them, which gives far
fewer pairs than all holders with each other and leaves no shared line out. Pairs
are aligned by patience diff, and aligned lines are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import id_and_text, read_table, saved


def _turns(lines: list[int]) -> Iterator[tuple[int, int]]:
    """Each line with the number of times that it came before."""
    seen: Counter[int] = Counter()
    for line in lines:
        yield line, seen[line]
        seen[line] += 1


def patience(a: list[int], b: list[int]) -> list[int]:
    """Positions of `b` whose lines are aligned with lines of `a`."""
    aligned, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            aligned.append(b0)
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            aligned.append(b1)
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {line: i for i, line in enumerate(a[a0:a1], a0) if in_a[line] == 1}
        shared = [(place[line], j) for j, line in enumerate(b[b0:b1], b0) if line in place and in_b[line] == 1]
        if not shared:  # only repeated lines are left: the first of a line meets the first, the second the second
            nth = {turn: i for i, turn in enumerate(_turns(a[a0:a1]), a0)}
            shared = [(nth[turn], j) for j, turn in enumerate(_turns(b[b0:b1]), b0) if turn in nth]
        # The longest run of these lines that keeps their order.
        tops: list[int] = []
        piles: list[int] = []
        before: list[int] = []
        for n, (i, _) in enumerate(shared):
            pile = bisect_left(tops, i)
            before.append(piles[pile - 1] if pile else -1)
            tops[pile : pile + 1], piles[pile : pile + 1] = [i], [n]
        n, end = piles[-1] if piles else -1, (a1, b1)
        while n >= 0:
            i, j = shared[n]
            todo.append((i, end[0], j, end[1]))
            end, n = (i, j), before[n]
        if shared:
            todo.append((a0, end[0], b0, end[1]))
    return sorted(aligned)


def _aligned(earlier: list[int | None], later: list[int | None]) -> list[int]:
    """Positions of `later` whose lines are aligned; blank lines (None) don't take part."""
    at = [j for j, line in enumerate(later) if line is not None]
    return [at[k] for k in patience([line for line in earlier if line is not None], [later[j] for j in at])]


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("earlier_lines", "lines"))
        places = [_aligned(a, b) for a, b in zip(*columns, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(places, pa.list_(pa.int32()))], ["doc_id", "key", "places"])


def _bare(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r"))


def _written(lines: Column) -> Column:
    """The number of lines that are not blank."""
    return F.size(F.filter(lines, lambda x: _bare(x) != "")).cast("long")


#: Later documents that are compared with one copy of an earlier one's lines, about.
PART = 5_000


def remove_shared_lines(docs: DataFrame) -> DataFrame:
    """Delete lines that are aligned with those of an earlier document (one
    with a smaller doc_id).

    A document is aligned with the first holder of each of its lines, and of each
    two of its lines in a row, blank ones aside. What it loses depends on earlier
    documents alone, not on how many others hold a line. Returns one row
    per input row: doc_id, text, n_lines and n_removed. Blank lines are neither
    counted nor removed, and blanks around a line don't matter. Null texts stay
    null; rows without a doc_id are passed through; of rows that share a doc_id
    none is earlier, and each text loses its own lines.
    """
    docs = id_and_text(docs)
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    hashed = F.transform(lines, lambda x: F.when(_bare(x) != "", F.xxhash64(_bare(x))))
    # A text is known by a hash of its lines: a doc_id may stand on several texts.
    docs = docs.withColumn("key", F.xxhash64(hashed, F.size(hashed)))
    rows = saved(docs.where("doc_id IS NOT NULL").select("doc_id", "key", hashed.alias("lines")), "lines")
    # Equal documents are aligned as one; all but the first lose every line.
    texts = saved(rows.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("lines").alias("lines")), "line_texts")
    written = F.array_compact("lines")
    in_a_row = F.zip_with(written, F.slice(written, 2, F.greatest(F.size(written), F.lit(1))), lambda x, y: F.when(y.isNotNull(), F.xxhash64(x, y)))
    place = F.struct("doc_id", "key").alias("place")
    held = texts.select(place, F.explode(F.array_distinct(written)).alias("part"), F.lit(1).alias("length")).union(
        texts.select(place, F.explode(F.array_distinct(F.array_compact(in_a_row))), F.lit(2))
    )
    shared = held.groupBy("part", "length").agg(F.min("place").alias("earlier"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = saved(
        held.join(shared, ["part", "length"]).where("earlier.doc_id < place.doc_id")
        .groupBy("place.key", F.col("earlier.key").alias("earlier")).agg(F.max("n").alias("n")), "line_pairs",
    )
    # The first holder of a common line meets many later documents: they are dealt to several copies of its lines.
    parts = F.ceil(F.col("n") / PART)
    first = pairs.groupBy("earlier").agg(F.max("n").alias("n")).select("earlier", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("copy"))
    first = first.join(texts.select(F.col("key").alias("earlier"), F.col("lines").alias("earlier_lines")), "earlier")
    both = pairs.select("key", "earlier", F.pmod("key", parts).alias("copy")).join(texts, "key").join(first, ["earlier", "copy"])
    aligned = both.select("doc_id", "key", "lines", "earlier_lines").mapInArrow(_align, "doc_id long, key long, places array<int>")
    aligned = aligned.groupBy("doc_id", "key").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))

    copies = rows.join(texts.select("key", F.col("doc_id").alias("first")), "key").where("doc_id <> first").select(
        "doc_id", "key", F.sequence(F.lit(0), F.size("lines") - 1).alias("places")
    )
    gone = aligned.union(copies).groupBy("doc_id", "key").agg(F.first("places").alias("places")).withColumnsRenamed({"doc_id": "gone_id", "key": "gone_key"})
    found = docs.join(gone, (docs.doc_id == gone.gone_id) & (docs.key == gone.gone_key), "left")
    kept = F.filter(lines, lambda x, i: ~F.coalesce(F.array_contains("places", i), F.lit(False)) | (_bare(x) == ""))
    return found.select(
        "doc_id", F.when(F.col("places").isNull() | F.col("text").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        _written(lines).alias("n_lines"), (_written(lines) - _written(kept)).alias("n_removed"),
    )


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines all `documents` lose to earlier ones, and a digest of
    what is left."""
    return remove_shared_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
