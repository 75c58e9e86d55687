"""Toxicity and licence classifiers on small made-up documents."""

import random

import pytest

from quayside.llm import licenses, toxicity

PLAIN = "the quick train leaves our green station before noon while many people read papers and drink tea".split()


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: toxic ones hold an invented insult, at times misspelt."""
    rng, rows, labels = random.Random(4), [], []
    for doc in range(600):
        words = rng.choices(PLAIN, k=30)
        toxic = int(doc % 5 == 0)
        if toxic:
            words[rng.randrange(30)] = rng.choice(["grumblor", "grumblor", "Zarkelin", "zarkelot", "zarkelum"])
        rows.append((doc, " ".join(words), toxic))
        labels.append((doc, toxic))
    return (spark.createDataFrame(rows, "doc_id long, text string, score long"),
            spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int"))


def test_lexicon_learns_words_and_beginnings(spark, labelled):
    docs, labels = labelled
    lexicon = toxicity.learn_lexicon(docs, labels.where("doc_id % 3 <> 1"))
    assert "grumblor" in lexicon.terms and any(t.startswith("zark") and t.endswith("*") for t in lexicon.terms)
    scores = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, lexicon).collect()}
    assert all(scores[doc] == (doc % 5 == 0) for doc in range(1, 600, 3))
    kept = toxicity.drop_toxic(docs, lexicon)
    assert kept.columns == docs.columns and kept.count() == 480
    assert toxicity.learn_lexicon(docs, labels.where("toxic = 0")).terms == {}
    assert toxicity.score_documents(docs.where("false"), lexicon).count() == 0


def test_misspellings_and_quotation():
    import pyarrow as pa

    lexicon = toxicity.Lexicon({"grumblor": 0.99, "zark*": 0.99, "fop": 0.99}, frozenset({"grumbler"}), 0.8)
    matcher = toxicity.Matcher(lexicon)
    assert matcher.match("grumblor") == ("grumblor", 0)
    for word in ("grumblr", "grrumblor", "grumbl0r", "xgrumblor", "grumblo"):
        assert matcher.match(word) == ("grumblor", 1), word
    for word in ("grumbler", "grumb", "gramblar", "fep", "zrk", "", "é"):
        assert matcher.match(word) is None, word
    assert matcher.match("zarkelin") == ("zark*", 0)
    longer = toxicity.Matcher(toxicity.Lexicon({"zark*": 0.9, "zarkelot": 0.9}))
    assert longer.match("barkxxelot") is None and longer.match("barkelot") == ("zarkelot", 1) and longer.match("zarkxxelot") == ("zark*", 0)
    texts = ["you grumblor", "a grumblor", 'he said "grumblor" once', "a grumb1or", None, ""]
    scores, matches = toxicity.Scorer(lexicon).scores(pa.array(texts))
    assert matches.tolist() == [1, 1, 1, 1, 0, 0]
    assert scores[0] == scores[1] > scores[3] > 0.7 > scores[2] > scores[4] == scores[5]


def test_signs_hide_no_term():
    import pyarrow as pa

    lexicon = toxicity.Lexicon({"grumblor": 0.99, "zark*": 0.99, "fopp": 0.99})
    found = ["gru*blor", "“grumblor”", "«grumblor»", "grumblor—now", "then—grumblor", "¡grumblor!", "z@rkelin", "f#pp", "(gru.blor)", "「grumblor」", "grum*blor,"]
    clean = ["gru**lor", "well-known", "“train”", "f-pp", "za-rotten", "a—b", "«»", "—", "i.e.", "x*"]
    scores, matches = toxicity.Scorer(lexicon).scores(pa.array([*(f"a {w} b" for w in found), *found, *clean, None, ""]))
    assert matches.tolist() == [1] * 2 * len(found) + [0] * (len(clean) + 2)
    assert all(score > 0.9 for score in scores[: 2 * len(found)])


def test_automaton_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    rng = random.Random(7)
    terms = {"".join(rng.choices("abc", k=rng.randint(5, 7))) for _ in range(12)}
    matcher = toxicity.Matcher(toxicity.Lexicon(dict.fromkeys(terms, 0.9)))
    for _ in range(5000):
        word = "".join(rng.choices("abcd", k=rng.randint(0, 9)))
        least = min(distance(word, term) for term in terms)
        found = matcher.match(word)
        assert (found is None) == (least > 1), word
        assert found is None or found[1] == least == distance(word, found[0])


def test_licences(spark):
    rng = random.Random(1)
    rows = [(i, "\n".join(" ".join(rng.choices(PLAIN, k=12)) for _ in range(4))) for i in range(200)]
    rows += [
        (300, rows[0][1] + "\nReleased under the MIT License.\nmore"), (301, "Licensed under the Apache License, version 2.0"),
        (302, "All rights reserved.\nAll rights reserved."), (303, "the train is free under the station"), (304, None), (305, ""),
        (306, "Licensed under CC BY-NC 4.0.\r\nThis work is licensed under the GNU General Public License, version 3."),
    ]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, label int")
    model, least = licenses.train(docs)
    got = {r.doc_id: (r.families, r.n_notices) for r in licenses.find_licenses(docs, model, least).collect()}
    assert len(got) == len(rows)
    want = {300: (["MIT"], 1), 301: (["Apache"], 1), 302: (["All rights reserved"], 2), 306: (["Creative Commons", "GPL"], 2)}
    assert {doc: found for doc, found in got.items() if found[1]} == want
    empty = docs.where("false")
    assert licenses.find_licenses(empty, *licenses.train(empty)).count() == 0


@pytest.fixture(scope="module")
def license_model(spark):
    rng = random.Random(1)
    return licenses.train(spark.createDataFrame([(i, " ".join(rng.choices(PLAIN, k=12))) for i in range(400)], "doc_id long, text string"))


def test_licences_in_wrapped_and_short_forms(spark, license_model):
    header = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    forms = [
        (header, "GPL"), ("Licensed under CC BY 4.0.", "Creative Commons"), ("SPDX-License-Identifier: GPL-2.0-only", "GPL"),
        ("SPDX-License-Identifier: BSD-2-Clause", "BSD"), ("MIT License", "MIT"), ("Released under\nthe MIT\nLicence", "MIT"), ("SPDX-License-Identifier: MIT", "MIT"),
        ("available under the GPLv3", "GPL"), ("Released under MIT.", "MIT"), ("Copyright 2020 Somebody. All rights\nreserved.", "All rights reserved"),
        ("Redistribution and use in source and binary forms, with or\nwithout modification, are permitted provided that", "BSD"),
        ("Licensed under the Apache License, Version 2.0 (the\n\"License\"); you may not use", "Apache"), ("Apache License\nVersion 2.0, January 2004", "Apache"),
        ("the driver needs a license for this program", None), ("der Zug fährt mit der Bahn, license", None), ("this program is free of charge, permission granted", None),
    ]
    rng = random.Random(1)
    plain = [" ".join(rng.choices(PLAIN, k=12)) for _ in range(400)]
    rows = [(i, f"{plain[i]}\n{form}\n{plain[-i - 1]}") for i, (form, _) in enumerate(forms)] + [(100 + i, text) for i, text in enumerate(plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.families, r.n_notices) for r in licenses.find_licenses(docs, *license_model).collect()}
    assert {forms[i][0]: got[i] for i in range(len(forms))} == {form: ([family], 1) if family else ([], 0) for form, family in forms}
    assert not any(got[100 + i][1] for i in range(400))


def test_mentions_grant_nothing(spark, license_model):
    """Precision and recall on made-up sentences that the model was not trained on."""
    names = {
        "MIT": "MIT License", "Apache": "Apache License 2.0", "GPL": "GNU General Public License, version 2", "BSD": "BSD 3-Clause License",
        "Mozilla": "Mozilla Public License 2.0", "Creative Commons": "CC BY-SA 4.0",
    }
    grants = ["All our code is licensed under the {}.", "Feel free to copy: this font is released under the {}.", "The data set was published under the {} in spring."]
    mentions = [
        "We do not use the {} here.", "My brother hates the {}.", "The old {} debate bored everyone.", "This tool is not licensed under the {}.",
        "Nobody in our office has read the {} to its end.",
    ]
    rows = [(family, text.format(name)) for family, name in names.items() for text in grants]
    rows += [(None, text.format(name)) for name in names.values() for text in mentions]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.families for r in licenses.find_licenses(docs, *license_model).collect()}
    right = sum(got[i] == [family] for i, (family, _) in enumerate(rows) if family)
    found = sum(len(families) for families in got.values())
    wrong = [(text, got[i]) for i, (family, text) in enumerate(rows) if got[i] != ([family] if family else [])]
    assert right / found >= 0.9 and right / (len(names) * len(grants)) >= 0.9, wrong


def test_each_text_has_its_own_licences(spark, license_model):
    rows = [(1, "Released under the MIT License."), (1, "GNU GPL"), (None, "SPDX-License-Identifier: Apache-2.0"), (None, "a train"), (2, "MIT License"), (2, "MIT License")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), *license_model).collect()
    assert sorted((r.doc_id or 0, r.families, r.n_notices) for r in got) == [
        (0, [], 0), (0, ["Apache"], 1), (1, ["GPL"], 1), (1, ["MIT"], 1), (2, ["MIT"], 1), (2, ["MIT"], 1)
    ]


def test_every_sign_passes_the_first_screen(spark):
    tokens = licenses.notices(spark).select(licenses.F.array_join("tokens", " ").alias("text"))
    signed = tokens.where(licenses.F.col("text").rlike("|".join(licenses.SIGNS.values())))
    assert signed.count() > 1000 and signed.where(~licenses.F.col("text").rlike(licenses.SIGN_WORDS)).count() == 0
