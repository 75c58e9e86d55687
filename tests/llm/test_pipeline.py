"""The corpus pipeline, stage by stage, on a few documents made up for the test."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda n: " ".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") + rng.choice("klmnrst") + str(rng.randrange(90)) for _ in range(n))
    docs = {i: [prose(60)] for i in range(100, 160)}
    docs |= {i: [f"{prose(20)} grumblor {prose(20)}"] for i in range(200, 260)}  # an invented term of abuse
    base, passage = prose(200), prose(80)
    docs |= {1: [base], 2: [base + " more"], 3: [base.upper()], 4: [f"{prose(70)} {passage}"], 5: [f"{passage} {prose(70)}", prose(90)], 6: [None], 7: [""]}
    docs[8] = [docs[100][0], prose(50)]  # one id on a copy and on a text of its own
    rows = [(i, text, "en", "made up", len(text or "")) for i, texts in docs.items() for text in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i in docs if i >= 100]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, table = table, stage(spark, table, str(tmp_path)).cache()
        assert name == "packing" or table.columns == before.columns
        kept[name] = sorted((r.doc_id, r.text) for r in table.collect() if r["text"]) if "text" in table.columns else table.collect()
    ids = {name: [i for i, _ in rows] for name, rows in kept.items() if name != "packing"}
    assert {i for i in ids["toxicity"] if i >= 100} == set(range(100, 160))
    assert 1 not in ids["exact_dedup"] and 3 in ids["exact_dedup"]  # equal but for A-Z: the larger id stays
    assert [text for i, text in kept["exact_dedup"] if i == 8] == [docs[8][1]] and 100 in ids["exact_dedup"]
    assert 2 in ids["near_copies"] and 3 not in ids["near_copies"] and ids["near_copies"].count(5) == 2
    fifth = [text for i, text in kept["repeated_passages"] if i == 5]
    assert sorted(len(text.split()) for text in fifth) == [70, 90]
    assert {r.doc_id for r in kept["packing"]} - {6, 7} == set(ids["repeated_passages"])  # 6 and 7 have no text
