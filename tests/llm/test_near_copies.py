"""Near copies against a comparison of all pairs."""

import random

from quayside.llm import near_copies


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, "one two"), (4, "One  two"), (5, "one three")]
    doc = 10
    for group in range(12):
        base = rng.choices(words, k=rng.choice([7, 40, 200, 3000]))
        for _ in range(rng.choice([1, 2, 9, 25])):
            text = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((doc, " ".join(text)))
            doc += 1
    return rows


def test_classes_and_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 2000)  # so that groups span several blocks
    rows = made_up_texts()
    sets = {doc: shingle_set(text) for doc, text in rows}
    links = {
        a: {b for b in sets if b != a and (sets[a] == sets[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))}
        for a in sets
    }
    classes = {}
    for doc in sorted(sets):
        if doc not in classes:
            todo = [doc]
            while todo:
                if classes.setdefault(node := todo.pop(), doc) == doc:
                    todo += [b for b in links[node] if b not in classes]
    docs = spark.createDataFrame([(d, t, d) for d, t in rows], "doc_id long, text string, rep long").repartition(4)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.near_copies(docs, recall=0.999).collect()}
    assert got == {doc: (classes[doc], len(links[doc])) for doc in sets}
    assert {r.doc_id for r in near_copies.drop_near_copies(docs).collect()} == set(classes.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies.near_copies(docs).count() == 0


def test_texts_under_one_id_are_judged_apart(spark):
    words = [f"w{i}" for i in range(120)]
    rows = [(1, " ".join(words[:60])), (5, " ".join(words[:59])), (5, " ".join(words[60:])), (6, " ".join(words[61:])), (7, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_copies.drop_near_copies(docs).collect())) == sorted([rows[0], rows[2], rows[4]])
