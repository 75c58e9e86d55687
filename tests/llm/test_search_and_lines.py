"""Vector search against a full comparison; line removal on small documents."""

import random

import numpy as np

from quayside.llm import line_dedup, vector_search


def test_search_equals_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 90)
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(400, 20)), 1)
    vectors[50:60] = vectors[40]  # ties
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, "x"), (1100, [1.0, None], "x"), (1200, [float("nan")] * 20, "x"), (1300, [float("inf")] * 20, "x")]
    table = vector_search.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string"))
    got = vector_search.top_matches(table.where("vec_id % 20 = 0"), table, k=5).collect()
    whole = np.floor(1024 * vectors.astype(np.float32).astype(np.float64)).astype(np.int64)
    want = set()
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want
    few = vector_search.top_matches(table.where("vec_id = 0"), table.where("vec_id < 3"), k=5)
    assert few.count() == 2
    assert vector_search.top_matches(table.where("false"), table.where("false")).count() == 0


def test_patience_aligns_in_order():
    assert line_dedup.patience([1, 2, 3, 4], [9, 2, 3, 8, 4]) == [1, 2, 4]
    assert line_dedup.patience([1, 2], [2, 1]) in ([0], [1])
    assert line_dedup.patience([], [1]) == line_dedup.patience([1], []) == []
    for a, b in (([1, 1, 2, 3], [1, 2, 1, 3]), ([7, 8, 7], [7, 7, 8])):
        got = line_dedup.patience(a, b)
        rest = iter(a)
        assert all(any(x == b[j] for x in rest) for j in got)  # a common subsequence


def test_shared_lines_leave_the_later_document(spark):
    rows = [(i, f"own line {i}\nfooter\nanother {i}") for i in range(100, 160)]
    rows += [
        (1, "alpha one\nbeta two\n\ngamma three\nfooter"),
        (2, "new start\nbeta two \n\ngamma three\nfooter\nnew end"),
        (3, "alpha one\nbeta two\n\ngamma three\nfooter"),
        (4, None), (5, ""), (6, "\n\n"), (None, "alpha one\nbeta two"),
    ]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, lines string")
    got = {r.doc_id: r for r in line_dedup.remove_shared_lines(docs).collect()}
    assert len(got) == len(rows)
    assert got[1].text == rows[60][1] and got[1].n_removed == 0
    assert got[2].text == "new start\n\nnew end" and (got[2].n_lines, got[2].n_removed) == (5, 3)
    assert got[3].text == "" and got[3].n_removed == 4
    assert got[4].text is None and got[None].n_removed == 0
    assert all(got[i].text == f"own line {i}\nanother {i}" for i in range(100, 160))  # document 1 holds the footer
    assert line_dedup.remove_shared_lines(docs.where("false")).count() == 0


def test_common_lines_leave_tables_of_any_size(spark):
    for size in (40, 1600):  # a twentieth to a quarter of the texts hold each shared line
        rows = [(0, "first\nnotice a"), (1, "second\nnotice b"), (2, "third\nsign\nsign\nfourth")]
        rows += [(i, f"own {i}\n" + {0: "notice a\nmore\nnotice b", 1: "sign\nmore\nsign"}.get(i % 4, "") + f"\nend {i}") for i in range(3, size)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        left = {r.doc_id: r.text.split("\n") for r in line_dedup.remove_shared_lines(docs).collect()}
        assert not [i for i in range(3, size) if {"notice a", "notice b", "sign"} & set(left[i])]
        assert all(f"own {i}" in left[i] and f"end {i}" in left[i] for i in range(3, size))


def test_other_documents_change_nothing(spark):
    pair = [(1, "alpha\nshared"), (2, "shared\nbeta")]
    for others in ([], [(i, f"own {i}") for i in range(3, 11)], [(i, f"own {i}\nshared") for i in range(3, 11)]):
        got = {r.doc_id: r.text for r in line_dedup.remove_shared_lines(spark.createDataFrame(pair + others, "doc_id long, text string")).collect()}
        assert (got[1], got[2]) == ("alpha\nshared", "beta")


def test_lines_equal_comparison_with_every_first_holder(spark, monkeypatch):
    """Against a plain loop over documents, with lines dealt to several copies."""
    monkeypatch.setattr(line_dedup, "PART", 3)
    rng = random.Random(11)
    texts = {i: [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 2) for _ in range(rng.randint(1, 6))] for i in range(60)}
    first, want = {}, {}
    for doc, lines in texts.items():
        parts = [*lines, *zip(lines, lines[1:])]
        earlier = {first[part] for part in parts if part in first}
        gone = {j for other in earlier for j in line_dedup.patience(texts[other], lines)}
        want[doc] = "\n".join(line for j, line in enumerate(lines) if j not in gone)
        for part in parts:
            first.setdefault(part, doc)
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.remove_shared_lines(docs).collect()} == want


def test_lines_of_most_texts_go_with_their_surroundings(spark):
    rows = [(i, f"own {i}\nheader\nmenu\ntext {i}\nfooter") for i in range(50)]
    got = line_dedup.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # Aligned documents lose all lines they share, the footer too.
    assert {r.text for r in got if r.doc_id} == {f"own {i}\ntext {i}" for i in range(1, 50)}


def test_blank_and_repeated_lines_hide_no_shared_line():
    assert line_dedup._aligned([None, 5], [5, None]) == [0]
    assert line_dedup.patience([1, 7, 2, 7, 3], [4, 7, 5, 7, 6]) == [1, 3]


def test_texts_under_one_id_lose_their_own_lines(spark):
    rows = [(i, f"own {i}") for i in range(10, 20)]
    rows += [(1, "a\nb\nc"), (2, "x\na\nb\nc"), (2, "p\nq"), (3, "p\nq\nr"), (3, "y\nz\na\nb")]
    got = line_dedup.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got if r.doc_id < 10) == [(1, "a\nb\nc"), (2, "p\nq"), (2, "x"), (3, "r"), (3, "y\nz")]
