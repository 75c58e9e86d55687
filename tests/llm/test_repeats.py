"""Repeated passages against a plain search of all windows."""

import hashlib
import random
import re

import pytest

from quayside.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kept_words(rows, length):
    first = {}
    words = {doc: WORD.findall(text or "") for doc, text in rows}
    for doc in sorted(words):
        for i in range(len(words[doc]) - length + 1):
            first.setdefault(tuple(words[doc][i : i + length]), doc)
    out = {}
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - length + 1):
            if first[tuple(own[i : i + length])] < doc:
                gone.update(range(i, i + length))
        out[doc] = [w for i, w in enumerate(own) if i not in gone]
    return words, out


@pytest.mark.parametrize("length", [50, 7])
def test_removed_words_equal_plain_search(spark, length):
    rng = random.Random(length)
    vocabulary = ["é", "a", "B", "b", "c.", "日本", "x" * 30] + [f"w{i}" for i in range(300)]
    passages = [rng.choices(vocabulary, k=rng.choice([length - 1, length, length + 1, 3 * length])) for _ in range(12)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a"), (5, "a " * 400), (6, "a " * 401)]
    for doc in range(10, 150):
        words = []
        for _ in range(rng.randrange(4)):
            words += rng.choice(passages) if rng.random() < 0.6 else rng.choices(vocabulary, k=rng.randrange(2 * length))
        text = "".join(w + rng.choice([" ", "\n", " \t ", "\r\n"]) for w in words)
        rows.append((doc, rng.choice(["", "  ", "\n"]) + text))
    rows.append((200, rows[50][1]))
    docs = spark.createDataFrame([(d, t, "x", d) for d, t in rows], "doc_id long, text string, places string, rest long")
    got = {r.doc_id: r for r in repeats.remove_repeats(docs.repartition(5), length).collect()}
    words, kept = kept_words(rows, length)
    assert set(got) == set(words)
    for doc, text in rows:
        assert got[doc].n_words == len(words[doc])
        assert got[doc].n_removed == len(words[doc]) - len(kept[doc])
        assert WORD.findall(got[doc].text or "") == kept[doc]
        if not got[doc].n_removed:
            assert got[doc].text == text
    assert sum(r.n_removed > 0 for r in got.values()) > 30
    cleaned = repeats.without_repeats(docs, length)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.rest for r in cleaned.collect()} == {d: d for d, _ in rows}


def test_query_digest(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    words, kept = kept_words(docs, 50)
    got = {r.doc_id: tuple(r)[1:] for r in repeats.repeats_removed(spark, sf001).collect()}
    assert got == {
        d: (len(words[d]), len(words[d]) - len(kept[d]), hashlib.sha256(" ".join(kept[d]).encode()).hexdigest()) for d in words
    }


def test_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(docs).count() == 0
    rows = spark.createDataFrame([(None, "a " * 60), (None, "a " * 60), (1, "a " * 60)], "doc_id long, text string")
    assert [r.n_removed for r in repeats.remove_repeats(rows).collect()] == [0, 0, 0]


def test_texts_under_one_id_lose_their_own_repeats(spark):
    shared, other = " ".join(f"s{i}" for i in range(60)), " ".join(f"o{i}" for i in range(70))
    rows = [(1, shared), (2, f"a b {shared}"), (2, f"{other} c"), (3, f"d {other}"), (3, f"{shared} e"), (3, "short")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.text.strip()) for r in got) == sorted([(1, shared), (2, "a b"), (2, f"{other} c"), (3, "d"), (3, "e"), (3, "short")])
