"""Repairs against a search through all edits of short conversations."""

import hashlib
import heapq
import random

from tillroll.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, seen int"
STARTS = ("user", "user", "assistant", "user")
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def cheapest(rows: list[tuple[str, str, bool, bool]]) -> tuple[int, str, tuple]:
    """Cost, edits and turns of the best repair, trying all edits in order of cost and spelling."""
    waiting = [(0, "", 0, 0, ())]
    while True:
        cost, edits, at, state, turns = heapq.heappop(waiting)
        if at == len(rows) and state in (0, 3):
            return cost, edits, turns
        to = 3 if state == 2 else 2
        heapq.heappush(waiting, (cost + 5, edits + "I", at, to, (*turns, (STARTS[state], ""))))
        if at < len(rows):
            role, text, lost, cut = rows[at]
            heapq.heappush(waiting, (cost + 2, edits + "D", at + 1, state, turns))
            if not lost:
                heapq.heappush(waiting, (cost + 1 + 5 * cut, edits + "R", at + 1, to, (*turns, (STARTS[state], text))))
                if (state, role[0]) in NEXT:
                    heapq.heappush(waiting, (cost + 5 * cut, edits + "K", at + 1, NEXT[state, role[0]], (*turns, (role, text))))


def test_repairs_are_the_cheapest(spark, monkeypatch):
    """Made-up chat turns; texts are kept in a file from the first row on."""
    monkeypatch.setattr(turn_repair, "IN_MEMORY", 0)
    rng = random.Random(8)
    rows, expected = [], {}
    for conv_id in range(120):
        kinds, seen, texts = [], set(), []
        for turn in range(rng.randrange(1, 6)):
            role = rng.choice(("system", "user", "user", "assistant", "assistant", "tool"))
            text = rng.choice(("", "One.", "Two?", "three", f"Turn {turn}!"))
            rows.append((conv_id, turn, role, text, 0))
            lost = not text or (role, text) in seen
            seen.add((role, text))
            kinds.append((role, text, lost, not lost and text == "three"))
        cost, edits, turns = cheapest(kinds)
        texts = "\n".join(f"{role}:{text}" for role, text in turns)
        expected[conv_id] = (cost, edits, hashlib.sha256(texts.encode()).hexdigest(), turns)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in turn_repair.audit_conversations(turns).collect()}
    assert found == {conv_id: e[:3] for conv_id, e in expected.items()}
    repaired = {}
    for r in sorted(turn_repair.repair_turns(turns).collect(), key=lambda r: (r.conv_id, r.place)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert {c: tuple(t) for c, t in repaired.items()} == {c: e[3] for c, e in expected.items() if e[3]}


def test_odd_rows(spark):
    """Made-up turns: nulls, equal and missing numbers, and a conversation longer than an Arrow batch."""
    rows = [(None, None, None, None, 0), (1, 3, "user", "Hi.", 0), (1, 3, "user", "Hi.", 0), (1, None, "system", "Be kind.", 0), (1, 7, "assistant", "Yes.", 0)]
    rows += [(2, i, "user" if i % 2 else "assistant", f"No. {i}.", 0) for i in range(1, 25_001)]
    found = {r.conv_id: r for r in turn_repair.audit_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[None].blank, found[None].audit, found[None].gaps) == (1, "D", 0)
    assert (found[1].duplicate, found[1].audit, found[1].gaps, found[1].illegal) == (1, "KKDK", 3, 1)
    assert (found[2].cost, found[2].audit) == (0, "K" * 25_000)


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert turn_repair.audit_conversations(turns).collect() == turn_repair.repair_turns(turns).collect() == []
