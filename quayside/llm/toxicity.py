"""Toxicity scores from a learnt lexicon, matched with spelling errors.

The lexicon holds whole words and word beginnings. Its trie is intersected
with Levenshtein automata of one allowed error; the product is made
deterministic as words are read, so that a word costs one table look-up for
each letter. A match counts by how often it was right in labelled documents
and by its context: words near it tell quotation from direct abuse.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.hashing import Words, hash_spans, slices
from quayside.llm.tables import id_and_text, read_table, saved
from quayside.llm.tokens import HashIndex

#: Labelled documents that the lexicon is learnt from, at most.
SAMPLE = 20_000
#: Beginnings of words that may become entries have these lengths.
STEMS = range(4, 8)
#: Words at each side of a match that make its context.
WINDOW = 6
#: Words that report speech, and words that address someone.
REPORTING = frozenset(
    "said says called calls wrote quote quoted word term sagte nannte schrieb zitat wort "
    "dit appelle écrit cite mot dijo llama escribió cita palabra".split()
)
ADDRESS = frozenset("you your you're u du dich dein ihr tu te toi ton vous eres tú usted".split())
QUOTES = frozenset("\"“”„«»‘’")
#: Signs at the edges of words.
SIGNS = ".,;:!?#$%&*\"'()[]“”„«»‘’–—…¿¡"
#: Signs that join words, and so seldom stand for a letter.
JOINERS = frozenset("-/.,:'’&_–—")
PARTS = re.compile(r"[^\W_]+")
OTHER = ""


@dataclass(frozen=True)
class Lexicon:
    """Terms with the share of their matches that were right. A term ending in
    * stands for all words that begin so. `known` words are no misspellings;
    other words one error away from a term count `misspelt` times its share."""

    terms: dict[str, float]
    known: frozenset[str] = frozenset()
    misspelt: float = 0.5


class Matcher:
    """Finds the lexicon term that a word is, or is one error away from.
    In word beginnings and terms under five letters, only a sign within the
    word counts as an error: another letter mostly makes another word."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self._next: list[dict[str, int]] = [{}]  # the trie: node to letter to node
        self._term: list[str | None] = [None]
        for term in lexicon.terms:
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    self._next.append({})
                    self._term.append(None)
                node = self._next[node][letter]
            if self._term[node] is None or term.endswith("*"):
                self._term[node] = term
        # What follows a word beginning is read in a node of its own, so that no longer term is reached past left-out letters.
        self._rest: dict[int, int] = {}
        for node, term in enumerate(self._term[:]):
            if term and term.endswith("*"):
                self._rest[node] = self._rest[len(self._next)] = len(self._next)
                self._next.append({})
                self._term.append(term)
        self._letters = {letter for node in self._next for letter in node}
        start = self._closed({(0, 0)})
        self._states, self._moves, self._found = {start: 0}, [{}], [self._accepted(start)]
        self._sets, self._hidden = [start], [self._accepted(start, signs=True)]

    def _closed(self, states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add what is reached by letters that the word leaves out."""
        return frozenset(states | {(child, 1) for node, errors in states if not errors for child in self._next[node].values()})

    def _accepted(self, states: frozenset[tuple[int, int]], signs: bool = False) -> tuple[str, int] | None:
        ends = [
            (errors, term) for node, errors in states
            if (term := self._term[node]) and (not errors or len(term) >= (4 if signs else 5) and (signs or not term.endswith("*")))
        ]
        return (min(ends)[1], min(ends)[0]) if ends else None

    def _step(self, state: int, letter: str) -> int:
        reached: set[tuple[int, int]] = set()
        for node, errors in self._sets[state]:
            if node in self._rest:
                reached.add((self._rest[node], errors))
            if letter in self._next[node]:
                reached.add((self._next[node][letter], errors))
            if not errors:
                reached.add((node, 1))
                reached.update((child, 1) for child in self._next[node].values())
        closed = self._closed(reached)
        if closed not in self._states:
            self._states[closed] = len(self._sets)
            self._sets.append(closed)
            self._moves.append({})
            self._found.append(self._accepted(closed))
            self._hidden.append(self._accepted(closed, signs=True))
        self._moves[state][letter] = self._states[closed]
        return self._states[closed]

    def _read(self, word: str) -> int:
        """The state after `word`, or after the letter that rules out all terms."""
        state = 0
        for letter in word:
            letter = letter if letter in self._letters else OTHER
            following = self._moves[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not self._sets[state]:
                break
        return state

    def match(self, word: str) -> tuple[str, int] | None:
        """The term and its number of errors (0 or 1), or None."""
        found = self._found[self._read(word)]
        return None if found is None or found[1] and word in self.lexicon.known else found

    def match_signed(self, text: str) -> tuple[str, str, int] | None:
        """The first term in a stretch without white space that holds signs:
        the word, its term and the number of errors. A sign in place of a
        letter, or between two, hides a term on purpose and is no error."""
        parts = list(PARTS.finditer(text))
        for part in parts:
            if found := self.match(part[0]):
                return part[0], *found
        if len(parts) < 2:
            return None
        whole = text[parts[0].start() : parts[-1].end()]
        found = self._hidden[self._read(whole)]
        if found is None or JOINERS.intersection(whole) and (len(found[0]) < 5 or found[0].endswith("*")):
            return None
        return whole, found[0], 0


def signed_stretches(spans: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last span of each stretch without white space that may hold
    signs around or inside a word."""
    apart = np.ones(len(spans.begin), bool)
    apart[1:] = spans.begin[1:] != spans.end[:-1]
    apart[spans.first[:-1][spans.first[:-1] < len(apart)]] = True
    first = np.flatnonzero(apart)
    last = np.append(first[1:], len(apart))[: len(first)] - 1
    signed = last - first >= 2
    # The first bytes of Latin-1, typographic, CJK and full-width signs.
    lead = (data == 0xC2) | (data == 0xE2)
    lead[:-1] |= ((data[:-1] == 0xE3) & (data[1:] == 0x80)) | ((data[:-1] == 0xEF) & (data[1:] == 0xBC))
    signed[np.searchsorted(spans.begin[first], np.flatnonzero(lead), side="right") - 1] = True
    return first[signed], last[signed]


class Scorer:
    """Scores texts by a lexicon, matching each distinct word once."""

    def __init__(self, lexicon: Lexicon, remembered: int = 1_000_000):
        self.lexicon, self._matcher, self._remembered = lexicon, Matcher(lexicon), remembered
        self._index, self._hit = HashIndex(), np.zeros(remembered, bool)

    def hits(self, texts: pa.Array) -> Iterator[tuple[int, str, str, int, list[str]]]:
        """Each match: text number, word, term, errors, and the context."""
        spans, data = hash_spans(texts)
        raw = data.tobytes()

        def word(i: int) -> str:
            return raw[spans.begin[i] : spans.end[i]].decode("utf-8", "replace").lower()

        code = self._index.find(spans.hashes)
        if (code < 0).any():
            new, at = np.unique(spans.hashes, return_index=True)
            new_only = self._index.find(new) < 0
            if self._index.size + new_only.sum() > self._remembered:
                self._index = HashIndex()
                self._hit = np.zeros(max(self._remembered, len(new)), bool)
            else:
                new, at = new[new_only], at[new_only]
            first = self._index.size
            self._index.add(new)
            self._hit[first : first + len(new)] = [self._matcher.match(word(i).strip(SIGNS)) is not None for i in at.tolist()]
            code = self._index.find(spans.hashes)
        found = np.flatnonzero(self._hit[code])
        owner = np.searchsorted(spans.first, found, side="right") - 1
        for i, text in zip(found.tolist(), owner.tolist(), strict=True):
            low, high = max(i - WINDOW, int(spans.first[text])), min(i + WINDOW + 1, int(spans.first[text + 1]))
            own = word(i).strip(SIGNS)
            yield text, own, *self._matcher.match(own), [word(k) for k in range(low, high)]
        first, last = signed_stretches(spans, data)
        unseen = np.searchsorted(found, first) == np.searchsorted(found, last, side="right")
        first, last = first[unseen], last[unseen]
        owner = np.searchsorted(spans.first, first, side="right") - 1
        for i, j, text in zip(first.tolist(), last.tolist(), owner.tolist(), strict=True):
            hidden = self._matcher.match_signed(raw[spans.begin[i] : spans.end[j]].decode("utf-8", "replace").lower())
            if hidden:
                low, high = max(i - WINDOW, int(spans.first[text])), min(j + WINDOW + 1, int(spans.first[text + 1]))
                yield text, *hidden, [word(k) for k in range(low, high)]

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's score from 0 to 1, and its number of matches."""
        clean, count = np.full(len(texts), 0.98), np.zeros(len(texts), np.int64)
        for text, _, term, errors, context in self.hits(texts):
            chance = self.lexicon.terms[term] * (self.lexicon.misspelt if errors else 1)
            clean[text] *= 1 - chance * context_weight(context)
            count[text] += 1
        return 1 - clean, count


def context_weight(context: list[str]) -> float:
    """How far a match counts: less where the words around it report or quote
    it, unless they address someone."""
    if ADDRESS.intersection(context):
        return 1.0
    reported = bool(REPORTING.intersection(context))
    quoted = sum(1 for word in context if QUOTES.intersection(word)) >= 2
    return (0.6 if reported else 1.0) * (0.6 if quoted else 1.0)


def surprising(right: int, wrong: int, share: float, tests: int) -> bool:
    """Whether `right` of right + wrong are far too many for chance, if the
    chance of each is `share` and this is one of `tests` questions."""
    n = right + wrong
    rate = right / n
    if rate <= share:
        return False
    bits = rate * math.log(rate / share) + (1 - rate) * math.log((1 - rate) / (1 - share) if rate < 1 else 1)
    return n * bits > math.log(tests / 0.05)


def _entries(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if n <= len(word))]


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = {w.strip(SIGNS) for w in (text or "").lower().split()}
            counts[toxic].update({entry for w in words if len(w) > 2 for entry in _entries(w)})
    entries = [e for e, n in counts[1].items()]
    for i in range(0, len(entries), 10_000):
        part = entries[i : i + 10_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.string()), *(pa.array([counts[k][e] for e in part], pa.int64()) for k in (1, 0))],
            ["entry", "toxic", "clean"],
        )
    # What only clean documents hold is no candidate, unless toxic ones of another task hold it.
    for i in range(0, len(rest := [e for e in counts[0] if e not in counts[1] and counts[0][e] > 1]), 10_000):
        part = rest[i : i + 10_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.string()), pa.array([0] * len(part), pa.int64()), pa.array([counts[0][e] for e in part], pa.int64())],
            ["entry", "toxic", "clean"],
        )


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn a lexicon from at most `sample` labelled documents, taken by a
    hash of their ids. `labels` has doc_id and toxic (0 or 1; null rows are
    passed over). Entries are words and word beginnings that toxic documents
    hold far too often for chance. Their distinct neighbouring words are counted
    too, so that near copies of one document count once. Without toxic documents
    the lexicon is empty."""
    chosen = (
        labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    rows = id_and_text(docs).join(F.broadcast(chosen), "doc_id")  # at most `sample` pairs of numbers
    rows = saved(rows.groupBy(F.sha2("text", 256).alias("copy")).agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")), "sample")
    total, toxic = rows.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return Lexicon({})
    share = toxic / total

    counts = rows.select("text", "toxic").mapInArrow(_count_documents, "entry string, toxic long, clean long")
    counts = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 2")
    counts = saved(counts, "entries")
    tests = counts.count()
    candidates = {r.entry: (r.toxic, r.clean) for r in counts.where(F.col("toxic") > 4 * F.col("clean")).collect()}

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = ["", *(w.strip(SIGNS) for w in (text or "").lower().split()), ""]
                for i in range(1, len(words) - 1):
                    for entry in _entries(words[i]):
                        if entry in candidates:
                            found.add((entry, f"{words[i - 1]} {words[i + 1]}", toxic))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.string(), pa.int32()), strict=True)],
                    ["entry", "near", "toxic"],
                )

    seen = rows.select("text", "toxic").mapInArrow(neighbours, "entry string, near string, toxic int").distinct()
    # Documents count, but copies of one document only once.
    seen = {
        r.entry: (min(r.right, candidates[r.entry][0]), max(r.all - r.right, candidates[r.entry][1]))
        for r in seen.groupBy("entry").agg(F.sum("toxic").alias("right"), F.count(F.lit(1)).alias("all")).collect()
    }
    good = {e: n for e, n in seen.items() if n[0] > 8 * n[1] and surprising(*n, share, tests)}
    terms: dict[str, float] = {}
    for entry, (right, wrong) in sorted(good.items(), key=lambda x: (len(x[0].rstrip("*")), x[0].endswith("*"))):
        stem = entry.removesuffix("*")
        if any(stem[:n] + "*" in terms for n in STEMS if n <= len(stem)):
            continue
        if entry.endswith("*") and any(
            longer != entry and longer.startswith(stem) and n[0] >= 0.9 * right for longer, n in good.items()
        ):
            continue  # a more exact entry explains nearly all of its matches
        terms[entry] = (right + 1) / (right + wrong + 1.05)
    return _judge_misspellings(rows, terms)


def _judge_misspellings(rows: DataFrame, terms: dict[str, float]) -> Lexicon:
    """Find which words one error away from a term are words of their own."""
    if not terms:
        return Lexicon({})

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(Lexicon(terms))
        for batch in (part for whole in batches for part in slices(whole, "text")):
            labels, found = batch.column("toxic").to_pylist(), {(text, word) for text, word, _, errors, _ in scorer.hits(batch.column("text")) if errors}
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for _, w in found], pa.string()), pa.array([labels[t] for t, _ in found], pa.int32())], ["word", "toxic"]
            )

    forms = rows.select("text", "toxic").mapInArrow(near, "word string, toxic int").groupBy("word").agg(
        F.sum("toxic").alias("right"), F.count(F.lit(1)).alias("all")
    ).collect()
    known = frozenset(r.word for r in forms if r.right <= 0.5 * r.all)
    # Words seen once tell how far a word never seen before can be trusted.
    once = [r.right for r in forms if r.all == 1]
    return Lexicon(terms, known, (sum(once) + 0.5) / (len(once) + 1))


def score_documents(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7) -> DataFrame:
    """Score each text: doc_id, score (0 to 1), predicted (1 from `threshold`
    on) and matches. Null and empty texts have no match and the lowest score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            scores, matches = scorer.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), pa.array(matches)],
                ["doc_id", "score", "predicted", "matches"],
            )

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double, predicted int, matches long")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7) -> DataFrame:
    """`docs`, all columns, without those that score `threshold` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            yield batch.filter(pa.array(scorer.scores(batch.column("text"))[0] < threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def learnt_from(spark: SparkSession, folder: str, docs: DataFrame) -> Lexicon:
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    return learn_lexicon(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all `documents`, by a lexicon learnt from the `labels` of
    two thirds of them."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, learnt_from(spark, folder, docs)).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted", "matches"
    )
