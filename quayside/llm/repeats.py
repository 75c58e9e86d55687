"""Passages that repeat across documents.

Every document is cut into fixed blocks of half the least length of a repeat.
All rolling windows of that length probe the index of blocks: a passage that
two documents share covers a whole block in each, so both documents get a hit
inside it. Hits are then extended: the full-length windows around them are
compared between documents, and overlapping matches join into maximal exact
repeats. Windows travel as packed arrays, several bytes each, one row for each
task's slice of texts and hash range, and windows that are common within a
slice are settled there and sent once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayside.llm.hashing import hash_words, slices
from quayside.llm.tables import read_table

PACKED = "bucket int, keys binary, gaps binary, ids binary, starts binary"
PLACES = "target int, ids binary, counts binary, places binary"
#: A document is known by its doc_id and a hash of its text: a doc_id may stand on several texts.
DOCUMENT = np.dtype([("doc_id", "<i8"), ("text_hash", "<i8")])


def _squeeze(values: np.ndarray) -> bytes:
    return len(values).to_bytes(4, "little") + pa.compress(values.astype("<i8").tobytes(), "zstd", asbytes=True)


def _unsqueeze(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    return np.frombuffer(pa.decompress(data[4:], 8 * n, "zstd", asbytes=True), "<i8")


def _documents(batch: pa.RecordBatch) -> np.ndarray:
    ids = np.empty(batch.num_rows, DOCUMENT)
    for field in DOCUMENT.names:
        ids[field] = batch.column(field).to_numpy()
    return ids


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    if not len(sorted_values):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))


class _Slice:
    """Packs windows of one slice of texts into a row for each bucket."""

    def __init__(self, first: np.ndarray, ids: np.ndarray, buckets: int):
        self.first, self.ids, self.buckets, self.rows = first, ids, buckets, []

    def add(self, bucket: np.ndarray, keys: np.ndarray | None, word: np.ndarray, flag: np.ndarray) -> None:
        """Windows that start at `word` of the slice, in ascending order.
        Without keys they are settled and only pass through."""
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        word, flag = word[order], flag[order]
        owner = np.searchsorted(self.first, word, side="right") - 1
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            part = slice(cuts[b], cuts[b + 1])
            own = owner[part][_runs(owner[part])]
            gaps = np.diff(word[part], prepend=0) * 2 + flag[part]
            self.rows.append((
                b, None if keys is None else keys[order[part]].tobytes(), _squeeze(gaps), self.ids[own].tobytes(), _squeeze(self.first[own]),
            ))

    def batch(self) -> pa.RecordBatch:
        kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
        columns = list(zip(*self.rows, strict=True)) or [()] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["bucket", "keys", "gaps", "ids", "starts"]
        )


def _answer(buckets: int, kind: str, judge: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]):
    """A function for all rows of a bucket: `judge` gets the keys, doc_ids and
    flags of its windows and picks some. These and the settled ones are
    returned as places in documents, packed for each part of the documents."""

    def answer(table: pa.Table) -> pa.Table:
        none = np.empty(0, np.int64)
        asked, found = [(np.empty(0, kind), np.empty(0, DOCUMENT), none, none)], []
        for keys, gaps, ids, starts in zip(*(table.column(c).to_pylist() for c in ("keys", "gaps", "ids", "starts")), strict=True):
            gaps, starts = _unsqueeze(gaps), _unsqueeze(starts)
            word = np.cumsum(gaps >> 1)
            owner = np.searchsorted(starts, word, side="right") - 1
            doc, place = np.frombuffer(ids, DOCUMENT)[owner], word - starts[owner]
            if keys is None:
                found.append((doc, place))
            else:
                asked.append((np.frombuffer(keys, kind), doc, place, gaps & 1))
        key, doc, place, flag = (np.concatenate(c) for c in zip(*asked, strict=True))
        chosen = judge(key, doc["doc_id"], flag)
        doc, place = (np.concatenate(c) for c in zip((doc[chosen], place[chosen]), *found, strict=True))
        return _by_document(doc, place, doc["doc_id"] % buckets)

    return answer


def _by_document(doc: np.ndarray, place: np.ndarray, target: np.ndarray) -> pa.Table:
    """One row for each target: its documents, their numbers of places, and
    all places."""
    order = np.lexsort((doc["text_hash"], doc["doc_id"], target))
    doc, place, target = doc[order], place[order].astype("<u4"), target[order]
    rows: dict[str, list] = {"target": [], "ids": [], "counts": [], "places": []}
    for a, b in pairwise([*_runs(target), len(doc)]):
        own = _runs(doc[a:b])
        rows["target"].append(target[a])
        rows["ids"].append(doc[a:b][own].tobytes())
        rows["counts"].append(np.diff(np.append(own, b - a)).astype("<u4").tobytes())
        rows["places"].append(place[a:b].tobytes())
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.table({c: pa.array(v, t) for (c, v), t in zip(rows.items(), kinds, strict=True)})


def _unpack_documents(table: pa.Table) -> pa.Table:
    """One row for each document of a target, from all buckets' answers."""
    ids, counts, places = (
        np.concatenate([np.frombuffer(x, kind) for x in table.column(c).to_pylist()])
        for c, kind in (("ids", DOCUMENT), ("counts", "<u4"), ("places", "<u4"))
    )
    doc = np.repeat(ids, counts)
    order = np.lexsort((doc["text_hash"], doc["doc_id"]))
    doc, places = doc[order], places[order]
    start = _runs(doc)
    offsets = (np.append(start, len(doc)) * 4).astype(np.int64)
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(start), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(places.tobytes())]
    )
    found = {f"found_{field}": pa.array(np.ascontiguousarray(doc[field][start])) for field in DOCUMENT.names}
    return pa.table(found | {"places": packed.cast(pa.binary())})


def _other_blocks(keys: np.ndarray, flag: np.ndarray) -> np.ndarray:
    """Which windows equal a block of the index other than themselves."""
    if not len(keys):
        return np.empty(0, bool)
    _, group = np.unique(keys, return_inverse=True)
    return np.bincount(group, weights=flag)[group] > flag


def _not_first(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which windows also start in a document with a smaller doc_id."""
    order = np.lexsort((doc, keys))
    start = _runs(keys[order])
    least = np.repeat(doc[order][start], np.diff(np.append(start, len(keys))))
    later = np.empty(len(keys), bool)
    later[order] = doc[order] > least
    return later


def _bucket_of(value: np.ndarray, buckets: int) -> np.ndarray:
    return ((value >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _probe(length: int, buckets: int):
    block = length // 2

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every rolling window of `block` words, flagged where it is one of
        the fixed blocks that make the index."""
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = hash_words(batch.column("text"))
            value, at = words.windows(block)
            text = np.searchsorted(words.first, at, side="right") - 1
            long = words.counts[text] >= length
            value, at, text = value[long], at[long], text[long]
            flag = ((at - words.first[text]) % block == 0).astype(np.int64)
            # A window that meets another's block within this slice is a hit
            # already; of equal blocks one is still sent, to tell other slices.
            settled = _other_blocks(value, flag)
            blocks = np.flatnonzero(settled & (flag == 1))
            sent = ~settled
            sent[blocks[np.unique(value[blocks], return_index=True)[1]]] = True
            out = _Slice(words.first, _documents(batch), buckets)
            # Bucket and key together are 32 bits and the bucket's: enough to
            # find candidates, which the next step compares in full.
            out.add(_bucket_of(value, buckets)[sent], value.astype(np.uint32)[sent], at[sent], flag[sent])
            out.add(text[settled] % buckets, None, at[settled], flag[settled])
            yield out.batch()

    return probe


def _gathered(places: pa.Array, first: np.ndarray) -> np.ndarray:
    """Places of all texts as word numbers of the slice. Each text has packed
    places, or null."""
    found = [
        np.frombuffer(own, "<u4").astype(np.int64) + start
        for own, start in zip(places.to_pylist(), first[:-1].tolist(), strict=True) if own
    ]
    return np.concatenate(found) if found else np.empty(0, np.int64)


def _covered(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of n numbers lie in any of the ranges from start to before end."""
    return np.cumsum(np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0


def _extend(length: int, buckets: int):
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The full-length windows around all hits."""
        for whole in batches:
            whole = whole.filter(whole.column("places").is_valid())
            for batch in slices(whole, "text"):
                words = hash_words(batch.column("text"))
                hit = _gathered(batch.column("places"), words.first)
                text = np.searchsorted(words.first, hit, side="right") - 1
                near = _covered(np.maximum(hit - (length - length // 2), words.first[text]), hit + 1, len(words.hashes))
                value, at = words.windows(length)
                value, at = value[near[at]], at[near[at]]
                ids = _documents(batch)
                text = np.searchsorted(words.first, at, side="right") - 1
                settled = _not_first(value, ids["doc_id"][text])
                out = _Slice(words.first, ids, buckets)
                flag = np.zeros(len(at), np.int64)
                out.add(_bucket_of(value, buckets)[~settled], value[~settled], at[~settled], flag[~settled])
                out.add(text[settled] % buckets, None, at[settled], flag[settled])
                yield out.batch()

    return extend


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = hash_words(batch.column("text"))
            start = _gathered(batch.column("places"), words.first)
            gone = _covered(start, start + length, len(words.hashes))
            before = np.append(0, np.cumsum(gone))
            removed = np.diff(before[words.first])
            texts = batch.column("text")
            changed = np.flatnonzero(removed)
            if len(changed):
                texts = texts.to_pylist()
                for i in changed.tolist():
                    a, b = int(words.first[i]), int(words.first[i + 1])
                    data = texts[i].encode("utf-8")
                    begin = words.begin[a:b] - words.begin[a] + (len(data) - len(data.lstrip(b" \t\n\v\f\r")))
                    edges = np.flatnonzero(np.diff(gone[a:b], prepend=True, append=True))
                    at = np.append(begin, len(data))[edges].tolist()
                    texts[i] = b"".join(data[x:y] for x, y in zip(at[::2], at[1::2], strict=True)).decode("utf-8")
                texts = pa.array(texts, pa.string())
            own = {c: batch.column(c) for c in ("doc_id", "text", "rest")}
            yield pa.RecordBatch.from_pydict(
                own | {"text": texts, "n_words": pa.array(words.counts), "n_removed": pa.array(removed)}
            )

    return remove


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word that lies in a passage of at least `length` words
    which an earlier document (smaller doc_id) holds too, word for word.

    Returns one row per input row: doc_id, text (untouched where nothing was
    removed), `rest` (a struct of all other input columns), n_words and
    n_removed. All passages are judged on the input. Of rows that share a doc_id
    none is earlier, whether their texts are equal or not; a null text stays
    null; rows without a doc_id are passed through.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        (F.struct(*others) if others else F.lit(0)).alias("rest"),
    ).withColumn("text_hash", F.xxhash64("text"))

    def with_places(found: DataFrame) -> DataFrame:
        # Both joins read the same shuffled documents.
        own = found.groupBy("target").applyInArrow(_unpack_documents, "found_doc_id long, found_text_hash long, places binary")
        same = (rows.doc_id == own.found_doc_id) & (rows.text_hash == own.found_text_hash)
        return rows.join(own, same, "left").drop("found_doc_id", "found_text_hash")

    hits = rows.drop("rest").where("doc_id IS NOT NULL").mapInArrow(_probe(length, buckets), PACKED).groupBy("bucket").applyInArrow(
        _answer(buckets, "<u4", lambda keys, doc, flag: _other_blocks(keys, flag)), PLACES
    )
    repeats = with_places(hits).mapInArrow(_extend(length, buckets), PACKED).groupBy("bucket").applyInArrow(
        _answer(buckets, "<u8", lambda keys, doc, flag: _not_first(keys, doc)), PLACES
    )
    found = with_places(repeats)
    schema = StructType([
        *(found.schema[c] for c in ("doc_id", "text", "rest")), StructField("n_words", LongType()), StructField("n_removed", LongType()),
    ])
    return found.mapInArrow(_remove(length), schema)


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all `documents` without passages of 50 words or more
    that an earlier document holds."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256")
    )


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """`docs`, all columns, with repeated passages removed from their texts."""
    return remove_repeats(docs, length).select(
        *(F.col(c) if c in ("doc_id", "text") else F.col("rest").getField(c).alias(c) for c in docs.columns)
    )
