"""Repair of conversations against a search over all edit sequences. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from ledgerqc.llm.conversations import repair_conversations, repair_summary

WHITE_SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id string, turn int, role string, text string, edit string"
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(rows: list[tuple]) -> tuple:
    """Figures of one conversation, by a search in order of cost and audit."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        ending = text.rstrip(WHITE_SPACE)
        faults.append("blank" if not ending else "duplicate" if (role, text) in seen else "truncated" if ending[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in ("", "a"):
            break
        if (i, state) in done:
            continue
        done.add((i, state))
        steps = [(5, "I", i, c, f"{ROLES[c]}:") for c in "ua"]
        if i < len(rows):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state, out))
            _, role, text = rows[i]
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                steps.append((more, "K", i + 1, role[:1], f"{role}:{text}"))
                steps += [(more + 1, "R", i + 1, c, f"{ROLES[c]}:{text}") for c in "ua"]
        for extra, edit, to, initial, line in steps:
            if (state, initial) in FOLLOWS:
                heapq.heappush(heap, (cost + extra, audit + edit, to, initial, (*out, line)))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    pairs = zip([r[1][:1] for r in rows], [r[1][:1] for r in rows[1:]])
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairs)
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def random_rows(conversations: int) -> list[tuple]:
    rng = random.Random(4)
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "One. ", "Two.\n", "e.g. this", "Zwölf."]
    return [
        (str(c) if c else None, rng.choice([None, *range(8)]), rng.choices(roles, (9, 9, 3, 1, 1, 1))[0], rng.choice(texts), "x")
        for c in range(conversations) for _ in range(rng.randint(1, 9))
    ]


def test_repairs_are_cheapest_and_first_in_order(spark):
    rows = random_rows(400)
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        by_conversation[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    found = {r[0]: tuple(r)[1:] for r in repair_summary(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {conv_id: cheapest(turns) for conv_id, turns in by_conversation.items()}


def test_a_conversation_longer_than_a_batch(spark):
    rows = [("long", i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "") for i in range(3000) if i not in (1500, 1501)]
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        found = repair_summary(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert len(found) == 1
    assert (found[0]["gaps"], found[0]["illegal"], found[0]["cost"]) == (2, 0, 0)
    assert found[0]["audit"] == "K" * 2998


def test_repaired_turns(spark):
    rows = [("a", 0, "system", "Help.", ""), ("a", 1, "bot", "Hello?", ""), ("a", 2, "assistant", "Hi.", ""), ("a", 3, "user", "", "")]
    turns = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(t["role"], t["text"], t["edit"], t["given_role"]) for t in turns] == [
        ("system", "Help.", "K", "system"), ("user", "Hello?", "R", "bot"), ("assistant", "Hi.", "K", "assistant"),
        ("user", "", "D", "user"),
    ]


def test_empty_table(spark):
    assert repair_summary(spark.createDataFrame([], SCHEMA)).count() == 0
