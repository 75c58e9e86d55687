"""Repair of conversations whose turns lost their structure.

A repaired conversation is empty, or user and assistant take turns, the user
first and the assistant last, perhaps after one system turn. For every length
there is just one such string of roles. The turns of a conversation are aligned
with it by Wagner and Fischer's method, for each length within Ukkonen's band:
no cell is filled whose missing or surplus turns alone cost more than the best
alignment known. Of the cheapest alignments the one with the least audit stays,
the string of its edits' initials.

A long conversation is aligned in blocks. Every block is solved for each role
that may have come before it and each that may end it, so the work grows in
proportion to the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tables import saved

DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
#: Turns that are aligned at once.
BLOCK = 48
BLANKS = " \t\n\x0b\f\r"
#: Codes of turns: the initial of the role, upper-case if the text breaks off.
GONE, OTHER = "x", "o"
#: What the repaired turns end with: nothing yet, a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
Edits = tuple[float, str]


class _Alignments:
    """The cheapest edits that turn the end of a block into the last k letters
    of "...uaua" or "...auau", for all k within the band."""

    def __init__(self, turns: str, last: str):
        self.turns, self.last = turns, last
        free = [0]
        for turn in reversed(turns):
            free.append(free[-1] + (turn != GONE))
        self.free = free[::-1]
        # The incumbent: whole turns keep their places, others go, and one letter is inserted if need be.
        whole = [turn for turn in reversed(turns) if turn.islower() and turn != GONE]
        self.most = sum(turn != self.letter(k) for k, turn in enumerate(whole, 1)) * REROLE + INSERT
        self.most += sum(turn.isupper() for turn in turns) * DELETE
        self.cost: list[dict[int, float]] = [{} for _ in range(len(turns) + 1)]
        for i in range(len(turns), -1, -1):
            row = self.cost[i]
            for k in range(max(0, self.free[i] - self.most // DELETE), self.free[i] + self.most // INSERT + 1):
                row[k] = min((cost for _, cost, _, _ in self.steps(i, k)), default=0 if i == len(turns) and not k else inf)

    def letter(self, k: int) -> str:
        """The letter with which the last k begin."""
        return self.last if k % 2 else (USER if self.last == ASSISTANT else ASSISTANT)

    def steps(self, i: int, k: int) -> Iterator[tuple[str, float, int, int]]:
        """Each edit that may come next, with the cost from here on."""
        if i < len(self.turns):
            yield "D", DELETE + self.cost[i + 1].get(k, inf), i + 1, k
        if k:
            yield "I", INSERT + self.cost[i].get(k - 1, inf), i, k - 1
        if k and i < len(self.turns) and self.turns[i] != GONE:
            same = self.turns[i].lower() == self.letter(k)
            cost = (0 if same else REROLE) + (UNFINISHED if self.turns[i].isupper() else 0)
            yield "K" if same else "R", cost + self.cost[i + 1].get(k - 1, inf), i + 1, k - 1

    def audit(self, i: int, k: int) -> str:
        """The least audit among the cheapest edits, traced back cell by cell."""
        letters = []
        while i < len(self.turns) or k:
            edit, _, i, k = next(step for step in self.steps(i, k) if step[1] == self.cost[i][k])
            letters.append(edit)
        return "".join(letters)

    def best(self, i: int, first: str) -> Edits:
        """Of all lengths that begin with `first`, the cheapest and least."""
        cost = min((cost for k, cost in self.cost[i].items() if k and self.letter(k) == first), default=inf)
        if cost == inf:
            return inf, ""
        return cost, min(self.audit(i, k) for k, c in self.cost[i].items() if c == cost and k and self.letter(k) == first)


@lru_cache(maxsize=100_000)
def align(turns: str) -> dict[tuple[str, str], Edits]:
    """The cheapest edits of a block of turns for each last role before it and
    each last role at its end."""
    n = len(turns)
    found = {(before, before): (DELETE * n, "D" * n) for before in (NOTHING, SYSTEM, USER, ASSISTANT)}
    systems = [(i, UNFINISHED if turn.isupper() else 0) for i, turn in enumerate(turns) if turn.lower() == SYSTEM]
    for i, cost in systems:
        alone = cost + DELETE * (n - 1), "D" * i + "K" + "D" * (n - i - 1)
        found[NOTHING, SYSTEM] = min(found.get((NOTHING, SYSTEM), alone), alone)
    for last in (USER, ASSISTANT):
        matrix = _Alignments(turns, last)
        user_first, assistant_first = matrix.best(0, USER), matrix.best(0, ASSISTANT)
        with_system = []
        for i, cost in systems:
            rest, audit = matrix.best(i + 1, USER)
            with_system.append((DELETE * i + cost + rest, "D" * i + "K" + audit))
        for before, edits in ((NOTHING, min([user_first, *with_system])), (SYSTEM, user_first), (ASSISTANT, user_first), (USER, assistant_first)):
            found[before, last] = min(found.get((before, last), edits), edits)
    return found


def cheapest_repair(turns: Iterable[str]) -> Edits:
    """Cost and audit of the cheapest repair of a conversation, given its turns'
    codes. Of equally cheap ones the audit that sorts first."""
    states: dict[str, Edits] = {NOTHING: (0, "")}
    block = ""

    def after(block: str) -> dict[str, Edits]:
        following: dict[str, Edits] = {}
        for (before, last), (cost, audit) in align(block).items():
            if before in states and cost < inf:
                edits = states[before][0] + cost, states[before][1] + audit
                following[last] = min(following.get(last, edits), edits)
        return following

    for turn in turns:
        block += turn
        if len(block) == BLOCK:
            states, block = after(block), ""
    states = after(block)
    return min(states[last] for last in (NOTHING, ASSISTANT) if last in states)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role: string, digest: binary>>"
)
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("digest", pa.binary())]))


def _report(conv_id: int, rows: Iterator[tuple]) -> tuple:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    codes, turns, illegal, before, first, last, places = [], [], 0, None, None, None, 0
    for _, turn, role, digest, fault in rows:
        initial = (role or "")[:1]
        code = initial if initial in ("s", "u", "a") else OTHER
        codes.append(GONE if fault in ("blank", "duplicate") else code.upper() if fault else code)
        turns.append((role, digest))
        if fault:
            faults[fault] += 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if turn is not None:
            first = turn if first is None else first
            places += turn != last
            last = turn
    cost, audit = cheapest_repair(codes)
    length, kept, own = len(audit) - audit.count("D"), [], iter(turns)
    for edit in audit:
        role, digest = (None, None) if edit == "I" else next(own)
        if edit != "D":
            place = len(kept) - length % 2  # an odd length begins with a system turn
            kept.append({"role": role if edit == "K" else ("assistant" if place % 2 else "user"), "digest": digest})
    return conv_id, last - first + 1 - places if places else 0, *faults.values(), illegal, cost, audit, kept


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    names = [field.split()[0] for field in REPORT.split(", turns")[0].split(", ")] + ["turns"]
    types = [*[pa.int64()] * 7, pa.string(), _TURNS]

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)

    for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)):
        held.append(_report(conv_id, rows))
        size += len(held[-1][-1])
        if size > 50_000:
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)):
        digest, joint = hashlib.sha256(), ""
        for _, _, role, text in rows:
            digest.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
        yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def _with_digest(turns: DataFrame) -> DataFrame:
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return turns.withColumn("digest", F.unhex(F.sha2(F.concat(F.coalesce("role", F.lit("")), F.lit("\0"), "text"), 256)))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    `turns` has conv_id, turn, role and text. Turns follow each other by turn,
    nulls first, and at the same turn by role and then by a digest of the text.
    The first fault of a turn counts: blank (white space only), duplicate (role
    and text came before) or truncated (no full stop, exclamation or question
    mark at the end). Blank and duplicate turns must go; a truncated one that
    stays adds to the cost. Returns conv_id, gaps (turn numbers left out),
    blank, duplicate, truncated, illegal (neighbours whose roles can't follow
    each other), cost, audit (D delete, I insert, K keep, R give another role)
    and turns, the repaired ones as role and digest. Null texts are blank, a
    null role follows nothing, and rows without conv_id belong to no conversation.

    Texts stay behind: a task holds some hundred bytes for each turn of its
    longest conversation.
    """
    bare = F.rtrim("text", F.lit(BLANKS))
    light = _with_digest(turns).select(
        "conv_id", "turn", "role", "digest", F.when(bare == "", "blank").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault")
    )
    earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    light = light.withColumn("fault", F.when((F.col("fault") == "blank").eqNullSafe(True), "blank").when(earlier, "duplicate").otherwise(F.col("fault")))
    return light.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest").mapInArrow(_reports, REPORT)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that `audits` leaves: conv_id, place (from 0), role and text.
    Inserted turns have an empty text."""
    texts = _with_digest(turns).groupBy("conv_id", "digest").agg(F.first("text").alias("text"))
    kept = audits.select("conv_id", F.posexplode("turns").alias("place", "kept")).select("conv_id", "place", "kept.role", "kept.digest")
    return kept.join(texts, ["conv_id", "digest"], "left").select("conv_id", "place", "role", F.coalesce("text", F.lit("")).alias("text"))


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id in `conversations`: its audit, and the SHA-256 of
    its repaired turns, written as role:text and joined by line feeds.
    Conversations without turns have no faults and an empty repair."""
    audits = saved(audit_conversations(turns), "audits")
    lines = repaired_turns(turns, audits).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    digests = lines.mapInArrow(_hash_lines, "conv_id long, repaired_sha256 string")
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(audits.drop("turns"), "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
