"""Conversation repair against a search through all edits, and against a plain
reading of whole conversations."""

import hashlib
import random
import re

from quayside.llm import conversations


def cheapest_of_all(turns):
    """Try every way to edit the coded turns."""
    best = []

    def go(i, roles, cost, audit):
        if cost > 2 * len(turns):  # deleting all turns costs that much
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best.append((cost, audit))
        if len(roles) < len(turns) + 2:
            for role in "ua":
                go(i, roles + role, cost + 5, audit + "I")
        if i < len(turns):
            go(i + 1, roles, cost + 2, audit + "D")
            if turns[i] != conversations.GONE:
                unfinished = 5 if turns[i].isupper() else 0
                go(i + 1, roles + turns[i].lower(), cost + unfinished, audit + "K")
                for role in "ua":
                    go(i + 1, roles + role, cost + unfinished + 1, audit + "R")

    go(0, "", 0, "")
    return min(best)


def test_repair_is_the_cheapest_of_all(monkeypatch):
    rng = random.Random(2)
    for block in (48, 2):
        monkeypatch.setattr(conversations, "BLOCK", block)
        conversations.align.cache_clear()
        for _ in range(150):
            turns = "".join(rng.choices("xsuaoSUA", k=rng.randrange(6)))
            assert conversations.cheapest_repair(turns) == cheapest_of_all(turns), turns


def test_blocks_change_nothing(monkeypatch):
    rng = random.Random(4)
    long = ["".join(rng.choices("xsuaoSUAO", [2, 1, 5, 5, 1, 1, 1, 1, 1], k=150)) for _ in range(5)]
    results = []
    for block in (200, 48, 7):
        monkeypatch.setattr(conversations, "BLOCK", block)
        conversations.align.cache_clear()
        results.append([conversations.cheapest_repair(turns) for turns in long])
    assert results[0] == results[1] == results[2]


def plain_report(rows):
    """Faults and repair of one conversation, its rows being in order."""
    seen, codes, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        signs = re.findall(r"[^\x20\x09-\x0D]", text or "")
        fault = "blank" if not signs else "duplicate" if (role, text) in seen else "truncated" if signs[-1] not in ".!?" else None
        seen.add((role, text))
        code = role[0] if role in ("system", "user", "assistant") else "o"
        codes += "x" if fault in ("blank", "duplicate") else code.upper() if fault else code
        if fault:
            faults[fault] += 1
    cost, audit = cheapest_of_all(codes)
    length, own, lines = len(audit) - audit.count("D"), iter(rows), []
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(own)
        if edit != "D":
            new = ("user", "assistant")[(len(lines) - length % 2) % 2]
            lines.append(f"{role if edit == 'K' else new}:{text}")
    roles = [role or " " for _, role, _ in rows]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_equal_a_plain_reading(spark):
    # Chat turns made up for this test.
    rng = random.Random(8)
    texts = ["Hello there.", "Why?", "It broke off", " \t\n", None, "", "Fine!　", "Yes. ", "Œuvre…", "Oui !\n"]
    talks = {}
    for conv in range(60):
        turns = sorted(rng.sample(range(9), rng.randrange(6)))
        turns = [None, *turns[1:]] if conv % 7 == 0 and turns else turns
        talks[conv] = [(t, rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts)) for t in turns]
    rows = [(conv, *row, "extra", 0) for conv, talk in talks.items() for row in talk] + [(None, 1, "user", "Hello.", "extra", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string, cost int").repartition(5)
    ids = spark.createDataFrame([(conv,) for conv in talks], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conversations.report_repairs(turns, ids).collect()}
    assert got == {conv: plain_report(talk) for conv, talk in talks.items()}


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.report_repairs(turns, turns).count() == 0
