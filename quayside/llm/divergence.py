"""How far the word use of a language's sources is apart.

One translation table lower-cases A-Z and blanks all other ASCII signs, so that
splitting at blanks gives a document's terms. Tasks count them per document and
add them up per source before anything is shuffled. Only terms that occur travel
on: a source's share of a term it lacks is the same for all such terms and is
filled in where sources are compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import read_table, saved

#: Bytes above ASCII stay, so that letters of all scripts do.
TERM_TABLE = bytes(code if code > 127 else ord(chr(code).lower()) if chr(code).isalpha() else 32 for code in range(256))
#: Bytes of text that are split into terms at once.
PIECE = 4_000_000
#: Counts that a task holds before it hands them on.
HELD = 500_000
#: Counts that one comparison of sources takes.
COMPARED = 500_000
#: Shares are whole numbers of this unit.
UNIT = 1_000_000_000


def count_terms(text: bytes) -> Counter[bytes]:
    """How often each term occurs in one document."""
    text, counts, start = text.translate(TERM_TABLE), Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], dict[bytes, list[int]]] = defaultdict(dict)
    held = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            n = len(terms)
            columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(terms, pa.binary())]
            totals = np.array(list(terms.values()), np.int64).reshape(n, 2)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(totals[:, 0]), pa.array(totals[:, 1])], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for text, lang, source in zip(batch.column("text"), batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True):
            terms = counts[lang, source]
            held -= len(terms)
            for term, n in count_terms(text.as_buffer().to_pybytes() if text.is_valid else b"").items():
                total = terms.get(term)
                if total is None:
                    terms[term] = [n, 1]
                else:
                    total[0] += n
                    total[1] += 1
            held += len(terms)
            if held > HELD:
                yield from rows()
                counts.clear()
                held = 0
    yield from rows()


def kept_terms(docs: DataFrame, least: int = 3) -> DataFrame:
    """Terms that at least `least` documents of their language hold, by source:
    lang, source, term, n (occurrences there) and lang_n (in the language)."""
    counts = docs.mapInArrow(_count_batches, "lang string, source string, term binary, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")  # one row for each source at most
    return counts.withColumns({"lang_n": F.sum("n").over(term), "lang_docs": F.sum("docs").over(term)}).where(F.col("lang_docs") >= least).select(
        "lang", "source", F.col("term").cast("string").alias("term"), "n", "lang_n"
    )


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share: n of `total` occurrences of `terms` different
    terms, one added to each, in units, rounded down and 1 added."""
    units = (n + 1).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", units, F.greatest(total + terms, F.lit(1)).cast("decimal(19,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare(table: pa.Table) -> pa.Table:
    """Sum the distances of all pairs of sources over the terms of one part. Rows
    without a term have a source's share of terms that it lacks."""
    table = table.combine_chunks()
    absent, present = table.filter(pc.is_null(table["term"])), table.filter(pc.is_valid(table["term"]))
    sources, lacking = absent["source"].combine_chunks(), absent["p"].to_numpy()
    source = pc.index_in(present["source"], value_set=sources).to_numpy()
    term = present["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(term, kind="stable")
    source, term, shares = source[order], term[order], present["p"].to_numpy()[order]
    n, terms = len(sources), int(term[-1]) + 1 if len(term) else 0
    sums, step = np.zeros((n, n), np.int64), max(1, 2_000_000 // n)
    for first in range(0, terms, step):
        low, high = np.searchsorted(term, [first, first + step])
        p = np.tile(lacking, (min(step, terms - first), 1))
        p[term[low:high] - first, source[low:high]] = shares[low:high]
        for i in range(n):
            apart = p[:, i : i + 1] - p
            sums[i] += (apart * apart // p).sum(axis=0)
    left, right = np.nonzero(~np.eye(n, dtype=bool))
    return pa.table({
        "lang": pa.array([table["lang"][0].as_py()] * len(left), pa.string()),
        "source": sources.take(left), "item": sources.take(right), "value": pa.array(sums[left, right]),
    })


def source_divergence(docs: DataFrame, least: int = 3, reported: int = 200) -> DataFrame:
    """Compare the word use of the sources within each language.

    `docs` has text, lang and source; nulls count as empty. Returns lang,
    source, part, item, value and rank (from 1, by value, then item). Part
    "pair" has a row for each other source of the language: the sum over all
    kept terms of (p - q)**2 / q, rounded down for each term, where p and q are
    the term's shares in source and item. Part "term" has the `reported` terms
    that lie furthest above their share in the whole language. A language
    without kept terms has pairs of value 0; an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = saved(kept_terms(docs, least), "kept_terms")
    langs = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    groups = docs.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = saved(groups.join(langs, "lang", "left").na.fill(0), "source_totals")

    parts = 1 + kept.count() // COMPARED
    shares = kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    present = shares.select("lang", F.pmod(F.xxhash64("term"), F.lit(parts)).alias("bucket"), "source", "term", "p")
    absent = groups.select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("bucket"), "source",
        F.lit(None).cast("string").alias("term"), share(F.lit(0), F.col("total"), F.col("terms")).alias("p"),
    )
    pairs = present.union(absent).groupBy("lang", "bucket").applyInArrow(_compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    in_lang = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = shares.withColumn("q", in_lang).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(best_first)).union(
        terms.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= reported)
    )


def documents_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of all `documents` are apart in each language."""
    return source_divergence(read_table(spark, folder, "documents"))
