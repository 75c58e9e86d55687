"""Word use by source against a plain count of every term everywhere."""

import random
import re
from collections import Counter, defaultdict

from quayside.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def plain(rows, least=3, reported=200):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    result = []
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= least]
        groups = {s: c for (other, s), c in counts.items() if other == lang}
        groups[None] = sum(groups.values(), Counter())  # the whole language

        def share(counted, term):
            return 1 + 1_000_000_000 * (counted[term] + 1) // (sum(counted[t] for t in kept) + len(kept))

        shares = {s: {t: share(c, t) for t in kept} for s, c in groups.items()}
        apart = lambda p, q: (p - q) * (p - q) // q
        for source in groups.keys() - {None}:
            p = shares[source]
            pairs = [(-sum(apart(p[t], shares[o][t]) for t in kept), o) for o in groups if o not in (source, None)]
            q = shares[None]
            terms = sorted((-apart(p[t], q[t]), t.encode(), t) for t in kept if groups[source][t] and p[t] > q[t])[:reported]
            result += [(lang, source, "pair", o, -v, i) for i, (v, o) in enumerate(sorted(pairs), 1)]
            result += [(lang, source, "term", t, -v, i) for i, (v, _, t) in enumerate(terms, 1)]
    return result


def made_up_rows():
    rng = random.Random(5)
    words = ["Haus", "haus", "HAUS!", "l'été", "Été", "été", "x1y", "日本", "İi", "\x85a", "a\xa0b", "\x1f", "ﬁn", "tab\tno\x0bend", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))]
    rows = [(None, None, None), ("", "xx", "s1"), ("alone", "xx", "s2"), (None, "de", "silent"), ("haus " * 3000, "de", "s1")]
    return rows + [
        (" ".join(rng.choices(words, k=rng.randrange(60))), rng.choice(["de", "en", None]), rng.choice(["s1", "s2", "s3", "é", None])) for _ in range(300)
    ]


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(divergence, "COMPARED", 150)  # several parts for each language
    monkeypatch.setattr(divergence, "HELD", 100)
    monkeypatch.setattr(divergence, "PIECE", 64)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *row, "t", 1) for i, row in enumerate(rows)], SCHEMA).repartition(6)
    got = divergence.source_divergence(docs, reported=20).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain(rows, reported=20), key=repr)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
