"""Token operators against the tokenizer libraries themselves."""

import hashlib
import os
import zlib

import numpy as np
import pytest

from quayside.llm import byte_bpe, exact_dedup, packing, records
from quayside.llm.tokens import tokenizer_path

# Made up for the tests: odd white space, contractions, marks, emoji, controls.
TEXTS = [
    None, "", " ", "\n\n", "a", "Don't stop, 'tis 3.5%!  Two  blanks.\n\n  Indented\t\tTabs \n end ",
    "É. é.'s café ≠ x≠y ÀÉ×2÷3 ª.º", "non breaking 　wide line \x1c unit",
    "日本語のテキスト, ไทย 👩‍👩‍👧 emoji🙂🙂", "<|endoftext|> is text |x| '|' 's 'S'll", "word " * 5000, "x" * 9000,
    "a.'re .'s b.' c' d'. (e) [f]. İ ΣΣ ß ẞ", "  leading", "trailing  ", "12345 6,789.00 1st",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, f"s{i}") for i, t in enumerate(TEXTS)] + [(100, "Twice Told", "en", None), (101, "twice told", "en", None)]
    # Extra columns with names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, length string, ids string").repartition(3)


def word_ids(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(None, "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_piece_without_gaps(spark, docs):
    got = packing.pack_documents(docs, tokenizer_path(None, "word_bpe_49k.json"), capacity=64).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc, own in pieces.items():
        ids = [*word_ids(texts[doc]), 0]
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 64)))
        for r in own:
            part = ids[r.piece * 64 : r.piece * 64 + 64]
            assert (r.start, r.length, r.ids_crc32) == (r.piece * 64, len(part), crc(part))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r.length for r in got) // 64) + 1


def test_fullest_combination_is_the_best_one():
    from itertools import product

    rng = np.random.default_rng(5)
    for _ in range(60):
        counts = {int(k): int(rng.integers(1, 4)) for k in rng.choice(np.arange(2, 30), 4, replace=False)}
        room = int(rng.integers(1, 60))
        chosen = packing.fullest(counts, room)
        assert all(n <= counts[k] for k, n in chosen.items())
        best = max(
            s for ns in product(*(range(n + 1) for n in counts.values()))
            if (s := sum(k * n for k, n in zip(counts, ns, strict=True))) <= room
        )
        assert sum(k * n for k, n in chosen.items()) == best


def test_records_round_trip(spark, docs, tmp_path):
    folder = f"file://{tmp_path}/records"
    tokenizer = tokenizer_path(None, "word_bpe_49k.json")
    index = records.write_records(docs, folder, tokenizer, file_bytes=4000)
    got = {r.doc_id: r for r in records.read_records(records.with_corpus_start(index), folder).collect()}
    start = 0
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*word_ids(r.text), 1]
        own = got[r.doc_id]
        assert (own.start, own.n_tokens) == (start, len(ids))
        assert np.frombuffer(own.ids, "<u4").tolist() == ids
        start += len(ids)
    assert index.select("file").distinct().count() > 1
    name = next((tmp_path / "records/records").glob("*.rec"))
    data = bytearray(name.read_bytes())
    data[14] ^= 1
    name.write_bytes(data)
    with pytest.raises(Exception, match="damaged record"):
        records.read_records(index, folder).collect()


def test_byte_bpe_equals_tiktoken(spark, docs):
    import tiktoken

    path = tokenizer_path(None, "byte_bpe_multi_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = byte_bpe.encode_documents(docs, path).collect()
    assert len(got) == len(texts)
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(texts[r.doc_id]), texts[r.doc_id][:50]
        assert bytes(r.decoded).decode() == texts[r.doc_id]


def test_exact_dedup_keeps_one_of_each_text(spark, docs, tmp_path):
    index = f"file://{tmp_path}/index"
    got = {r.doc_id: r for r in exact_dedup.deduplicate(docs, index, buckets=4).collect()}
    assert len(got) == len(TEXTS) + 2
    assert (got[0].keep_id, got[0].kept, got[1].kept, got[0].group_size) == (1, False, True, 2)
    assert (got[100].keep_id, got[101].keep_id) == (101, 101)
    assert got[101].text_sha256 == hashlib.sha256(b"twice told").hexdigest()
    accents = exact_dedup.deduplicate(
        spark.createDataFrame([(1, "ÉA"), (2, "éa"), (3, "Éa")], "doc_id long, text string"), f"file://{tmp_path}/other")
    assert {r.doc_id: r.keep_id for r in accents.collect()} == {1: 3, 2: 2, 3: 3}
    # A later batch, after the catalog has forgotten the table.
    spark.sql(f"DROP TABLE {exact_dedup.DigestIndex(spark, index, 4).name}")
    later = spark.createDataFrame([(200, "TWICE told"), (201, "new"), (202, "new")], "doc_id long, text string")
    got = {r.doc_id: r for r in exact_dedup.deduplicate(later, index, buckets=4).collect()}
    assert (got[200].keep_id, got[200].kept) == (101, False)
    assert (got[201].keep_id, got[202].keep_id, got[202].kept) == (202, 202, True)


def test_empty_tables(spark, docs, tmp_path):
    empty = docs.where("false")
    tokenizer = tokenizer_path(None, "word_bpe_49k.json")
    assert packing.pack_documents(empty, tokenizer).count() == 0
    assert exact_dedup.deduplicate(empty, f"file://{tmp_path}/none").count() == 0
    index = records.write_records(empty, f"file://{tmp_path}/records", tokenizer)
    assert records.read_records(records.with_corpus_start(index), f"file://{tmp_path}/records").count() == 0
