"""Licence notices in documents, by family.

Paragraphs end at blank lines, so that wrapped notices stay whole. Their licence
wording, runs of words that follow each other in known notices too, is read
together with the words around it by a logistic regression over sparse word
n-grams. The class `unknown` holds ordinary text and sentences that mention a
licence without granting it; how sure a licence must be is calibrated on such
rows that the model was not trained on. A prediction counts if the notices of
its family explain the wording. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import id_and_text, read_table, saved

UNKNOWN = "unknown"

#: Names of licences, as they follow "licensed under the" or stand as a heading.
NAMES = {
    "Apache": ["Apache License", "Apache Software License", "Apache 2.0 License", "Apache-2.0 License"]
    + [f"Apache {name}{v}" for v in ("1.0", "1.1", "2.0") for name in ("", "License ", "License, Version ", "Software License, Version ")],
    "MIT": ["MIT License", "MIT/X11 License", "MIT-0 License"],
    "GPL": [
        f"{name}{version}"
        for name in ("GNU General Public License", "GNU Lesser General Public License", "GNU Library General Public License",
                     "GNU Affero General Public License", "GNU GPL", "GNU LGPL", "GNU AGPL", "GPL", "LGPL", "AGPL")
        for version in ("", " License", *(f"{v}{n}" for n in ("1", "2", "2.0", "2.1", "3", "3.0") for v in (" ", " v", ", version ", "v", "-")))
    ],
    "BSD": [f"{kind}BSD License" for kind in ("", "New ", "Modified ", "Revised ", "Simplified ", "2-Clause ", "3-Clause ", "4-Clause ")]
    + [f"BSD{join}{n}-Clause{end}" for n in "01234" for join in (" ", "-") for end in ("", " License")],
    "Mozilla": [f"{name}{v}" for name in ("Mozilla Public License", "MPL") for v in ("", " 1.1", " 2.0", ", version 1.1", ", version 2.0", ", v. 2.0")],
    "Eclipse": [f"{name}{v}" for name in ("Eclipse Public License", "EPL") for v in ("", " 1.0", " 2.0", " v1.0", " v2.0", ", version 2.0")],
    "Boost": [f"Boost Software License{v}" for v in ("", " 1.0", ", Version 1.0", " Version 1.0")],
    "Creative Commons": ["Creative Commons License", "Creative Commons Zero", "CC0", "CC0 1.0", "CC0 1.0 Universal", "CC0-1.0"] + [
        f"{name} {version}{end}"
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
        for name, end in (
            *((f"CC{join}{kind}", "") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for join in (" ", "-")),
            *((f"Creative Commons Attribution{kind}", end)
              for kind in ("", "-ShareAlike", "-NonCommercial", "-NoDerivatives", "-NoDerivs", "-NonCommercial-ShareAlike",
                           "-NonCommercial-NoDerivatives", "-NonCommercial-NoDerivs")
              for end in (" International License", " Unported License", " Generic License")),
        )
    ],
}
#: Short identifiers of licences.
IDENTIFIERS = {
    "Apache": ["Apache-1.0", "Apache-1.1", "Apache-2.0"],
    "MIT": ["MIT", "MIT-0"],
    "GPL": [
        f"{name}{end}" for name in ("GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-1.0", "AGPL-3.0")
        for end in ("", "-only", "-or-later")
    ],
    "BSD": ["0BSD", "BSD-1-Clause", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"],
    "Mozilla": ["MPL-1.1", "MPL-2.0"],
    "Eclipse": ["EPL-1.0", "EPL-2.0"],
    "Boost": ["BSL-1.0"],
    "Creative Commons": ["CC0-1.0"] + [
        f"CC-{kind}-{version}" for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
    ],
}
#: What comes before a name or identifier where a licence is granted.
GRANTS = (
    "Licensed under", "This work is licensed under the", "Released under", "This project is released under the", "Distributed under the",
    "Available under the", "Published under the", "Provided under the", "Licensed under the terms of the", "License:",
)
#: What turns a grant into its opposite, or into a mere thought.
DENIALS = ("is not", "was never", "cannot be", "is no longer", "instead of being", "if it were", "whether it is", "used to be", "are not", "isn't", "wasn't")
#: What stands before a grant that holds.
ASSERTIONS = ("is", "are", "it was", "has been", "which is", "it is", "they were", "code is", "files are")
#: Public licence notices as authors write them into their works.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "GNU General Public License Version 3, 29 June 2007",
        "GNU General Public License Version 2, June 1991",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "Mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Eclipse": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "Boost": ["Distributed under the Boost Software License, Version 1.0."],
    "Creative Commons": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "All rights reserved": ["All rights reserved.", "Copyright (c) by the author. All rights reserved."],
}
#: What wording must hold to count for a family: its name or best known phrase.
SIGNS = {
    "Apache": r"\bapache\b",
    "MIT": r"\bmit(-0| x11)? license\b|\b(identifier|under|the|license) mit(-0)?\b|\bpermission is hereby granted\b",
    "GPL": r"\bgeneral public license\b|\b[al]?gpl",
    "BSD": r"\b0?bsd\b|\bredistribution and use in source and binary forms\b",
    "Mozilla": r"\bmozilla public license\b|\bmpl\b",
    "Eclipse": r"\beclipse public license\b|\bepl\b",
    "Boost": r"\bboost software license\b|\bbsl-1\.0\b",
    "Creative Commons": r"\bcreative commons\b|\bcc[ -]by\b|\bcc0\b",
    "All rights reserved": r"\ball rights reserved\b",
}
#: Text without any of these holds no sign, so its words need not be read.
SIGN_WORDS = (
    r"(?i)(?<![a-z0-9])(?:licen[sc]e|apache|permission|[al]?gpl|0?bsd|redistribution|mpl(?![a-z0-9])|epl(?![a-z0-9])|bsl-|creative|cc0"
    r"|cc[^\p{L}\p{N}]+by|reserved|(?:identifier|under|the)[^\p{L}\p{N}]+mit(?![a-z0-9]))"
)
FAMILIES = [UNKNOWN, *NOTICES]
#: Words and word pairs that the model knows, at most, and in how many examples each must stand.
FEATURES, LEAST_EXAMPLES = 1 << 14, 20
#: Words before and after licence wording that are read with it.
CONTEXT = 3
#: The share of the wording that notices of one family must explain.
EXPLAINED = 0.8
#: Stands before the first word of each line.
LINE = "\u00b6"


def words(text: Column) -> Column:
    """Lower-case words and numbers; versions such as 2.0 stay whole, and
    "licence" is read as "license"."""
    return F.regexp_extract_all(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), 0)


def pairs(tokens: Column) -> Column:
    """Each word with the one after it."""
    return F.zip_with(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))), F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )


def paragraphs(text: Column) -> Column:
    """What blank lines part. Lines of mere comment signs are blank."""
    return F.split(text, r"\n[\s*#/;%-]*\n")


def marked_words(paragraph: Column) -> Column:
    """The words of `words`, with LINE before the first word of each line."""
    lines = F.regexp_replace(F.concat(F.lit("\n"), F.replace(paragraph, F.lit(LINE), F.lit(" "))), r"\n[^\p{L}\p{N}]*", f" {LINE}")
    return F.regexp_extract_all(F.replace(F.lower(lines), F.lit("licence"), F.lit("license")), F.lit(LINE + r"?[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), 0)


def plain(text: Column) -> Column:
    return F.replace(text, F.lit(LINE), F.lit(""))


def wording(tokens: Column, known: list[str]) -> Column:
    """The runs of words whose pairs are all `known`, each as one string.
    Every other word is a run of its own. Spark looks a pair up in a hash set
    of the listed ones, so that their number doesn't matter."""
    return F.split(F.array_join(F.zip_with(
        tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))),
        lambda a, b: F.concat(a, F.when(plain(F.concat(a, F.lit(" "), b)).isin(known), " ").otherwise("\n")),
    ), ""), "\n")


def in_context(runs: Column, i: Column) -> Column:
    """Run `i` as tokens, the words around it, and whether it has lines of its own."""
    def near(start: Column) -> Column:
        return F.split(plain(F.array_join(F.slice(runs, F.greatest(start, F.lit(1)), F.least(F.lit(CONTEXT), start + CONTEXT - 1)), " ")), " ")

    before, after = near(i + 1 - CONTEXT), near(i + 2)
    return F.struct(
        i.alias("at"), F.split(F.trim(plain(F.get(runs, i))), " ").alias("tokens"),
        F.slice(F.reverse(before), 1, CONTEXT).alias("before"), F.slice(after, 1, CONTEXT).alias("after"),
        (F.get(runs, i).startswith(LINE) & F.coalesce(F.get(runs, i + 1).startswith(LINE) | (F.get(runs, i + 1) == ""), F.lit(True))).alias("alone"),
    )


def draw_ordinary(docs: DataFrame, sample: int) -> DataFrame:
    """At most `sample` distinct lines, drawn by a hash of their text.
    Only hashes are compared; the drawn lines alone are fetched."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).withColumn("draw", F.xxhash64("line"))
    drawn = F.broadcast(lines.select("draw").distinct().orderBy("draw").limit(sample))  # `sample` numbers
    return lines.join(drawn, "draw").groupBy("draw").agg(words(F.first("line")).alias("tokens")).where(F.size("tokens") > 0)


def _table(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    rows = [(FAMILIES.index(family), text) for family, text in dict.fromkeys(rows)]
    return spark.createDataFrame(rows, "label int, text string").select("label", words(F.col("text")).alias("tokens"))


def notices(spark: SparkSession) -> DataFrame:
    """Wording that grants a licence: label and tokens."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    for named in (NAMES, IDENTIFIERS):
        rows += [(family, f"{grant} {name}") for family, names in named.items() for name in names for grant in GRANTS]
    rows += [(family, f"SPDX-License-Identifier: {name}") for family, names in IDENTIFIERS.items() for name in names]
    return _table(spark, rows)


def known_pairs(known: DataFrame) -> DataFrame:
    """The word pairs of the notices, in one row: all, and those of each label."""
    each = known.select("label", F.explode(pairs(F.col("tokens"))).alias("pair")).groupBy("label").agg(F.collect_set("pair").alias("own"))
    own = F.map_from_entries(F.collect_list(F.struct("label", "own")))
    return F.broadcast(each.agg(F.array_distinct(F.flatten(F.collect_list("own"))).alias("known"), own.alias("own")))


def with_grams(rows: DataFrame) -> DataFrame:
    """The words and word pairs of the wording, and the words around it."""
    return rows.withColumn("grams", F.concat(
        "tokens", pairs(F.col("tokens")), F.transform("before", lambda w: F.concat(F.lit("< "), w)), F.transform("after", lambda w: F.concat(F.lit("> "), w)),
        F.when(F.col("alone"), F.array(F.lit("| |"))).otherwise(F.array().cast("array<string>")),
    ))


def examples(spark: SparkSession, ordinary: DataFrame) -> DataFrame:
    """Training rows: label, tokens, before, after, alone and draw, a hash.

    Notices, whole and in parts, and names that have a line to themselves are
    licences. Names within ordinary lines, denied grants and ordinary text are
    not. The words around them come from `ordinary` lines."""
    none = F.array().cast("array<string>")
    notice, names = notices(spark), _table(spark, [(f, text) for f, texts in NAMES.items() for name in texts for text in (name, f"the {name}")])
    whole = _table(spark, [(family, text) for family, texts in NOTICES.items() for text in texts])
    parts = whole.where(F.size("tokens") > 12).select("label", F.explode(F.sequence(F.lit(1), F.size("tokens") - 11)).alias("start"), "tokens")
    frames = spark.createDataFrame([(True, x) for x in DENIALS] + [(False, x) for x in ASSERTIONS], "denied boolean, frame string")
    # Each grant in about a quarter of the few frames.
    framed = notice.where(F.array_contains("tokens", "under")).join(F.broadcast(frames), F.xxhash64("tokens", "frame") % 4 == 0)
    often = F.lit(LEAST_EXAMPLES)
    kinds = [
        notice.select("label", "tokens", none.alias("near"), (F.xxhash64("tokens") % 2 == 0).alias("alone"), F.lit(2).alias("copies")),
        parts.select("label", F.slice("tokens", F.col("start"), 12), none, F.lit(False), often),
        whole.select("label", "tokens", none, F.lit(False), often),
        names.where(F.element_at("tokens", 1) != "the").select("label", "tokens", none, F.lit(True), F.lit(2)),
        names.select(F.lit(0), "tokens", none, F.lit(False), F.lit(4)),
        framed.select(F.when(F.col("denied"), 0).otherwise(F.col("label")), "tokens", F.reverse(words(F.col("frame"))), F.lit(False), F.lit(1)),
    ]
    rows = kinds[0]
    for kind in kinds[1:]:
        rows = rows.union(kind)
    # At most `sample` stretches of a few words.
    around = F.broadcast(ordinary.agg(F.sort_array(F.collect_list(F.slice("tokens", 1, CONTEXT))).alias("stretches")))
    copies = rows.select("*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).withColumn("draw", F.xxhash64("label", "tokens", "near", "alone", "copy"))

    def stretch(seed: int) -> Column:
        some = F.when(F.size("stretches") > 0, F.get("stretches", F.pmod(F.xxhash64("draw", F.lit(seed)), F.size("stretches")).cast("int")))
        return F.when((F.xxhash64(F.lit(seed), "draw") % 4 != 0), F.coalesce(some, none)).otherwise(none)

    made = copies.join(around).select(
        "label", "tokens", F.slice(F.concat("near", stretch(1)), 1, CONTEXT).alias("before"), stretch(2).alias("after"), "alone", "draw"
    )
    return made.union(ordinary.select(F.lit(0), "tokens", none, none, F.col("draw") % 4 < 2, "draw"))


def train(docs: DataFrame, sample: int = 6000) -> tuple[PipelineModel, float]:
    """Train on `examples` with at most `sample` ordinary lines. A fifth of the
    rows without a licence calibrates. Returns the model and the least
    probability that a licence must have: so many of those rows stay below it
    as 999 in 1000."""
    spark = docs.sparkSession
    ordinary = saved(
        draw_ordinary(docs, sample).join(known_pairs(notices(spark))).where(F.size(F.array_intersect(pairs(F.col("tokens")), "known")) == 0).select("tokens", "draw"),
        "ordinary",
    )
    rows = saved(with_grams(examples(spark, ordinary)).coalesce(8), "training")  # a few megabytes
    calibrates = (F.col("label") == 0) & (F.pmod("draw", F.lit(5)) == 0)
    learnt = rows.where(~calibrates)
    balance = learnt.groupBy("label").count().select("label", (1 / F.col("count")).alias("weight"))  # a row for each family
    balance = balance.withColumn("weight", F.when(F.col("label") == 0, F.col("weight") * len(NOTICES)).otherwise(F.col("weight")))
    counts = CountVectorizer(inputCol="grams", outputCol="features", binary=True, vocabSize=FEATURES, minDF=LEAST_EXAMPLES).fit(learnt)
    learnt = counts.transform(learnt.join(F.broadcast(balance), "label"))
    model = PipelineModel([counts, LogisticRegression(maxIter=40, regParam=1e-4, weightCol="weight").fit(learnt)])
    surest = model.transform(rows.where(calibrates)).select((1 - vector_to_array("probability")[0]).alias("p")).agg(F.percentile("p", 0.999)).first()[0]
    return model, max(0.5, surest or 0.0)


def find_licenses(docs: DataFrame, model: PipelineModel, least: float) -> DataFrame:
    """Licence families of each document. Returns one row per input row:
    doc_id, families (sorted, without repeats; empty if there are none) and
    n_notices, the runs of licence wording that grant one. Null and empty texts
    have no notices. Each text is judged by itself, also if its doc_id is null
    or stands on other texts too."""
    docs = id_and_text(docs).withColumn("key", F.xxhash64("text"))
    known = known_pairs(notices(docs.sparkSession))
    listed = known.first().known  # of the notices in this module alone
    read = docs.where(F.col("text").rlike(SIGN_WORDS)).select("doc_id", "key", F.posexplode(paragraphs(F.col("text"))).alias("paragraph", "body"))
    read = read.where(F.col("body").rlike(SIGN_WORDS)).join(known).select(
        "doc_id", "key", "paragraph", "own", wording(marked_words(F.col("body")), listed).alias("runs")
    )
    signed = F.filter(F.sequence(F.lit(0), F.size("runs") - 1), lambda i: plain(F.get("runs", i)).rlike("|".join(SIGNS.values())))
    runs = read.select("doc_id", "key", "paragraph", "own", "runs", F.explode(signed).alias("i")).select(
        "doc_id", "key", "paragraph", "own", in_context(F.col("runs"), F.col("i")).alias("run")
    ).select("doc_id", "key", "paragraph", "own", "run.*")
    scored = model.transform(with_grams(runs)).withColumn("label", F.col("prediction").cast("int"))
    seen = pairs(F.col("tokens"))
    explained = F.size(F.filter(seen, lambda pair: F.array_contains(F.col("own")[F.col("label")], pair))) >= EXPLAINED * F.size(seen)
    named = F.lit(False)
    for family, sign in SIGNS.items():
        named |= (F.col("label") == FAMILIES.index(family)) & F.array_join("tokens", " ").rlike(sign)
    confirmed = scored.where((F.col("label") > 0) & (1 - vector_to_array("probability")[0] >= least) & named & explained)
    names = F.array(*map(F.lit, FAMILIES))
    found = confirmed.groupBy(F.col("doc_id").alias("found_id"), F.col("key").alias("found_key")).agg(
        F.sort_array(F.collect_set(names[F.col("label")])).alias("families"), F.count_distinct("paragraph", "at").alias("n_notices")
    )
    return docs.select("doc_id", "key").join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("key") == F.col("found_key")), "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families granted in all `documents`."""
    docs = read_table(spark, folder, "documents")
    return find_licenses(docs, *train(docs))
