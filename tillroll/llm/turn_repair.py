"""Repairs conversations whose turns were lost, doubled, cut off or given to the wrong speaker.

A sound conversation has an optional system turn, then user and assistant in turns. The cheapest
edits that restore this order are found by dynamic programming. Rows stream through a task from a
conversation's last turn to its first; only four costs are carried along, across Arrow batches. For
each row one byte says what to do in each of the four states that the turns before it can end in.
Following these bytes from the first turn on gives the edits. Long conversations keep bytes and
texts in a temporary file of their task until then, so memory doesn't grow with their length.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.runtime import ship_package_code

BLANK = " \t\n\x0b\x0c\r"
#: Text characters of one conversation that are kept in memory before they go to a file.
IN_MEMORY = 1 << 24

DELETE, INSERT, KEEP, RENAME = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, RENAME: 1}
#: What a turn costs that stays although its text is cut off.
CUT_OFF = 5
# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_WANTED = ("user", "user", "assistant", "user")
_AFTER = (2, 2, 3, 2)
#: Cheapest way to end a conversation from each state: inserting the turns that are missing.
_AT_END = (0, 10, 5, 0)


@lru_cache(maxsize=None)
def _step(costs: tuple[int, ...], initial: str, lost: bool, cut_off: bool) -> tuple[tuple[int, ...], int]:
    """Costs before a row, given those after it, and the best edit in each state, two bits each.

    Among equally cheap edits the first letter counts, which makes the whole string of edits the
    first in alphabetical order.
    """
    best = []
    for state, cost in enumerate(costs):
        ways = [(cost + COSTS[DELETE], DELETE)]
        if not lost:
            ways.append((costs[_AFTER[state]] + COSTS[RENAME] + CUT_OFF * cut_off, RENAME))
            if (state, initial) in _KEPT:
                ways.append((costs[_KEPT[state, initial]] + CUT_OFF * cut_off, KEEP))
        best.append(min(ways))
    for _ in best:
        best = [min(way, (best[_AFTER[state]][0] + COSTS[INSERT], INSERT)) for state, way in enumerate(best)]
    return tuple(cost for cost, _ in best), sum("DIKR".index(edit) << 2 * state for state, (_, edit) in enumerate(best))


class _Conversation:
    """One conversation, given row by row from its end."""

    def __init__(self) -> None:
        self.costs, self.paid = _AT_END, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.later: str | None = None
        self.turns = self.last = self.first = None
        self.rows: list[tuple[str, str, int]] = []
        self.size = 0
        self.file = None
        self.places: list[int] = []

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        end = text.rstrip(BLANK)[-1:]
        fault = "blank" if not end else "duplicate" if seen else "truncated" if end not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        if self.later is not None and initial + self.later not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.later = initial
        if turn is not None and turn != self.first:
            self.last = turn if self.last is None else self.last
            self.first, self.turns = turn, (self.turns or 0) + 1
        costs, edits = _step(self.costs, initial, fault in ("blank", "duplicate"), fault == "truncated")
        # Only differences between the costs matter for what follows, so few cases occur.
        least = min(costs)
        self.costs, self.paid = tuple(cost - least for cost in costs), self.paid + least
        self.rows.append((role, text, edits))
        self.size += len(text)
        if self.size > IN_MEMORY:
            self.file = self.file or tempfile.TemporaryFile()
            self.places.append(self.file.tell())
            pickle.dump(self.rows, self.file)
            self.rows, self.size = [], 0

    def _forwards(self) -> Iterator[tuple[str, str, int]]:
        yield from reversed(self.rows)
        for place in reversed(self.places):
            self.file.seek(place)
            yield from reversed(pickle.load(self.file))

    def edits(self) -> Iterator[tuple[str, str, str]]:
        """Each edit with the role and text of its turn, from the first turn on."""
        state = 0
        for role, text, edits in self._forwards():
            while (edit := "DIKR"[edits >> 2 * state & 3]) == INSERT:
                yield INSERT, _WANTED[state], ""
                state = _AFTER[state]
            if edit != DELETE:
                role, state = (role, _KEPT[state, role[:1]]) if edit == KEEP else (_WANTED[state], _AFTER[state])
            yield edit, role, text
        while state in (1, 2):
            yield INSERT, _WANTED[state], ""
            state = _AFTER[state]

    def gaps(self) -> int:
        return 0 if self.turns is None else self.last - self.first + 1 - self.turns


def _stream(turns: DataFrame) -> DataFrame:
    """Rows of each conversation together, from its last turn to its first, with repeats marked."""
    id_text = F.col("conv_id").cast("string").alias("conv_id")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select(id_text, F.col("turn").cast("long").alias("turn"), role, text).repartition("conv_id")
    # Both windows and sorts below work within the conversations of a task, so rows move once only.
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    marked = rows.withColumn("seen", F.row_number().over(same) > 1)
    ordered = marked.sortWithinPartitions("conv_id", F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("text"), F.desc("seen"))
    # Numbers without nulls keep their type in pandas.
    known = F.coalesce("turn", F.lit(0)).alias("turn")
    return ordered.select("conv_id", known, F.col("turn").isNotNull().alias("numbered"), "role", "text", "seen")


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, _Conversation]]:
    conv_id, conversation = None, None
    for batch in batches:
        for row_id, turn, numbered, role, text, seen in zip(*(batch[c].tolist() for c in batch), strict=True):
            if conversation is None or row_id != conv_id:
                if conversation:
                    yield conv_id, conversation
                conv_id, conversation = row_id, _Conversation()
            conversation.add(turn if numbered else None, role, text, seen)
    if conversation:
        yield conv_id, conversation


def _in_batches(rows: Iterator[tuple], columns: list[str], size: int = 4096) -> Iterator[pd.DataFrame]:
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield pd.DataFrame(kept, columns=columns)
            kept = []
    if kept:
        yield pd.DataFrame(kept, columns=columns)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns go by
    number, those without one first, and equal numbers by role and text. A null role or text counts
    as one space, and turns without ``conv_id`` are one conversation. Turns without text and
    repeated ones are removed. Returns ``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit``:
    K for a turn that was kept, R for one given to another speaker, I for an inserted one.
    """
    ship_package_code()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for conv_id, conversation in _conversations(batches):
                kept = (edit for edit in conversation.edits() if edit[0] != DELETE)
                for place, (edit, role, text) in enumerate(kept):
                    yield conv_id, place, role, text, edit

        return _in_batches(rows(), ["conv_id", "place", "role", "text", "edit"])

    found = _stream(turns).mapInPandas(run, "conv_id string, place long, role string, text string, edit string")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and what ``repair_turns`` does about it.

    Returns one row per ``conv_id``: ``gaps`` (missing turn numbers), the number of ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbouring turns whose speakers don't follow
    each other), the ``cost`` of the repair, ``audit`` (its edits in order, D for a removed turn) and
    ``repaired_sha256``, of the repaired turns as lines ``role:text``.
    """
    ship_package_code()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for conv_id, conversation in _conversations(batches):
                audit, digest, between = bytearray(), hashlib.sha256(), b""
                for edit, role, text in conversation.edits():
                    audit += edit.encode()
                    if edit != DELETE:
                        digest.update(between + f"{role}:{text}".encode())
                        between = b"\n"
                cost = conversation.paid + conversation.costs[0]
                yield conv_id, conversation.gaps(), *conversation.faults.values(), cost, audit.decode(), digest.hexdigest()

        return _in_batches(rows(), ["conv_id", *counts, "audit", "repaired_sha256"], 256)

    schema = f"conv_id string, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    found = _stream(turns).mapInPandas(run, schema)
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
