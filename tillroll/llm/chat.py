"""Chat transcripts in plain text, parsed into turns and written in one format.

Who speaks is marked in many ways, or not at all, and a colon alone proves nothing. So each
line is described by what it begins with and how it looks, and a hidden Markov model whose
states are the roles, each at the start of a turn or within one, finds the likeliest sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.runtime import ship_package_code

ROLES = ("system", "user", "assistant")
#: States: each role at the start of a turn, then each role within one.
STATES = len(ROLES) * 2
#: What speakers are called at the start of a line, by role.
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "q", "question", "customer", "me"),
    "assistant": ("assistant", "ai", "bot", "a", "answer", "agent", "model"),
}
_MARK = re.compile(r"^\s*[\[<(*#|]*\s*([A-Za-z]+)\s*[|\])>*]*\s*[:>\]|]\s*\**\s*")
_SPEAKER = {name: i + 1 for i, role in enumerate(ROLES) for name in MARKERS[role]}


def line_features(line: str) -> tuple[int, int]:
    """The role that a marker names (0: none, 4: another word), and the line's look: blank, question, short or long."""
    found = _MARK.match(line)
    marker = _SPEAKER.get(found[1].lower(), 4) if found else 0
    plain = line.strip()
    look = 0 if not plain else 1 if plain.endswith("?") else 2 if len(plain) < 200 else 3
    return marker, look


class RoleModel:
    """Log-probabilities of first states, moves, markers and looks, from smoothed counts."""

    def __init__(self, first: np.ndarray, moves: np.ndarray, markers: np.ndarray, looks: np.ndarray):
        share = lambda n: np.log((n + 0.1) / (n + 0.1).sum(axis=-1, keepdims=True))
        self.first, self.moves, self.markers, self.looks = map(share, (first, moves, markers, looks))
        inner = np.arange(len(ROLES)) + len(ROLES)
        self.first[inner] = -1e9  # a transcript begins with a turn
        for state in inner:  # and a turn goes on only with its own role
            self.moves[[s for s in range(STATES) if s % len(ROLES) != state % len(ROLES)], state] = -1e9

    def roles(self, lines: list[str]) -> list[int]:
        """The likeliest state of each line (Viterbi)."""
        seen = np.array([line_features(x) for x in lines], np.int64).reshape(-1, 2)
        fits = self.markers[:, seen[:, 0]].T + self.looks[:, seen[:, 1]].T
        best, back = self.first + fits[0], np.zeros(fits.shape, np.int64)
        for t in range(1, len(lines)):
            ways = best[:, None] + self.moves
            back[t] = ways.argmax(axis=0)
            best = ways.max(axis=0) + fits[t]
        path = [int(best.argmax())]
        for t in range(len(lines) - 1, 0, -1):
            path.append(int(back[t][path[-1]]))
        return path[::-1]

    def turns(self, text: str | None) -> list[tuple[str, str]]:
        """The role and text of every turn, without its marker; none for a null or blank text."""
        if not (text or "").strip():
            return []
        lines, found = text.split("\n"), []
        for line, state in zip(lines, self.roles(lines), strict=True):
            if state < len(ROLES):
                marked = line_features(line)[0] == state + 1
                found.append((ROLES[state], [_MARK.sub("", line, count=1) if marked else line]))
            else:
                found[-1][1].append(line)
        return [(role, "\n".join(parts).strip()) for role, parts in found]


def fit(lines: DataFrame) -> RoleModel:
    """Count states in labelled ``lines``: ``transcript_id``, ``line_no``, ``line``, ``role``, ``starts`` (a turn).

    Spark counts every line; only the few possible combinations reach the driver.
    """
    ship_package_code()

    @F.udf("struct<marker:int,look:int>")
    def features(line: str):
        return line_features(line or "")

    role = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")) - 1
    state = (role + F.when(F.col("starts"), 0).otherwise(len(ROLES))).cast("int")
    known = lines.where(F.col("role").isin(*ROLES)).select("transcript_id", "line_no", state.alias("s"), features("line").alias("f"))
    next_line = known.select("transcript_id", (F.col("line_no") - 1).alias("line_no"), F.col("s").alias("next"))
    moved = known.join(next_line, ["transcript_id", "line_no"]).groupBy("s", "next").count()
    first, moves, markers, looks = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, 5)), np.zeros((STATES, 4))
    for s, after, n in moved.collect():
        moves[s, after] += n
    for s, marker, look, at_start, n in known.groupBy("s", "f.marker", "f.look", F.col("line_no") == 0).count().collect():
        markers[s, marker] += n
        looks[s, look] += n
        first[s] += n * at_start
    return RoleModel(first, moves, markers, looks)


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """The turns of every transcript (``transcript_id``, ``text``), and the canonical form of the whole.

    Returns ``transcript_id``, ``turns`` (an array of ``role`` and ``text``) and ``rendered``: each
    turn as ``<|role|>``, its text and ``<|end|>`` on lines of their own. Null and blank
    transcripts have no turns. Other columns are ignored.
    """
    ship_package_code()
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [model.turns(text) for text in batch.column(1).to_pylist()]
            rendered = ["".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns) for turns in parsed]
            turns = pa.array([[{"role": r, "text": t} for r, t in turns] for turns in parsed], turn)
            yield pa.RecordBatch.from_arrays([batch.column(0), turns, pa.array(rendered)], ["transcript_id", "turns", "rendered"])

    schema = "transcript_id long, turns array<struct<role:string,text:string>>, rendered string"
    return transcripts.select("transcript_id", "text").mapInArrow(run, schema)
