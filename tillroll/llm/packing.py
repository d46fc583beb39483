"""Packing of documents into training sequences of one fixed capacity.

Only the histogram of piece lengths goes to the planner, so planning costs the same for any
number of documents: it has one entry per length up to the capacity.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.encoder import encode_column
from tillroll.llm.worker import text_slices
from tillroll.runtime import ship_package_code
from tillroll.storage import stage

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def length_patterns(capacity: int, spread: int = 12) -> np.ndarray:
    """Rows of up to three lengths (0: none) that fill ``capacity`` exactly.

    All pairs, and for each longest length about ``spread`` evenly spaced triples.
    """
    rows = [(capacity - b, b, 0) for b in range(1, capacity // 2 + 1)]
    for a in range(-(-capacity // 3), capacity - 1):
        rest = capacity - a
        low, high = -(-rest // 2), min(a, rest - 1)
        middle = np.unique(np.linspace(low, high, spread).round().astype(int)) if low <= high else []
        rows += [(a, int(b), int(rest - b)) for b in middle]
    return np.array(rows, np.int64).reshape(-1, 3)


def fit_repeats(histogram: np.ndarray, patterns: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to use each pattern: non-negative least squares of their lengths against ``histogram``.

    Projected gradient descent with momentum. Each pattern touches three lengths, so a step
    takes a few sums and look-ups instead of a matrix product.
    """
    size = len(histogram)

    def total(x: np.ndarray) -> np.ndarray:
        out = np.bincount(patterns.ravel(), np.repeat(x, 3), minlength=size)
        out[0] = 0
        return out

    uses = np.bincount(patterns.ravel(), minlength=size).astype(float)
    step = 1 / (3 * uses[1:].max(initial=1))
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        gap = total(ahead) - histogram
        gap[0] = 0
        new = np.maximum(0, ahead - step * gap[patterns].sum(axis=1))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        x, ahead, pace = new, new + (pace - 1) / faster * (new - x), faster
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequence contents, as lengths, with the number of sequences of each kind.

    ``histogram[n]`` counts the pieces of length n; its last index is the capacity. Fitted
    patterns are rounded down to what is there, then up where all their lengths are left. What
    remains goes, longest first, to the open sequence with the least room that still fits.
    """
    capacity, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan: Counter = Counter()
    if left[capacity]:
        plan[(capacity,)] = int(left[capacity])
        left[capacity] = 0
    patterns = length_patterns(capacity)
    repeats = fit_repeats(left, patterns)
    for wanted in (np.floor(repeats), np.ceil(repeats - np.floor(repeats) - 0.5)):
        for i in np.argsort(-wanted, kind="stable")[: int((wanted > 0).sum())]:
            need = Counter(int(n) for n in patterns[i] if n)
            times = min(int(wanted[i]), *(int(left[n]) // k for n, k in need.items()))
            if times > 0:
                plan[tuple(sorted(need.elements(), reverse=True))] += times
                for n, k in need.items():
                    left[n] -= k * times
    open_kinds: dict[int, Counter] = defaultdict(Counter)
    room = np.zeros(capacity + 1, bool)
    for length in range(capacity - 1, 0, -1):
        count = int(left[length])
        while count:
            fits = np.flatnonzero(room[length:])
            if len(fits):
                free = length + int(fits[0])
                kind, there = next(iter(open_kinds[free].items()))
                times = min(count, there)
                open_kinds[free][kind] -= times
                if not open_kinds[free][kind]:
                    del open_kinds[free][kind]
                room[free] = bool(open_kinds[free])
            else:
                free, kind = capacity, ()
                each = capacity // length
                times = count // each or 1
                kind = (length,) * ((each if count >= each else count) - 1)
                free -= length * len(kind)
                count -= times * len(kind)
            open_kinds[free - length][(*kind, length)] += times
            room[free - length] = free > length
            count -= times
    for kinds in open_kinds.values():
        plan.update(kinds)
    return sorted(plan.items(), reverse=True)


def place_table(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: runs of them, by length and first piece of the run."""
    used, sequence, rows = Counter(), 0, []
    for kind, times in plan:
        offset = 0
        for length in kind:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"key": table[:, 0] * (1 << 40) + table[:, 1], "nth": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """The token pieces of every document, each with its place among those of its length in its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, last in text_slices(batch.column(1), 1 << 21):
                some = batch.slice(first, last - first)
                rows = []
                for doc_id, ids in zip(some.column(0).to_pylist(), encode_column(some.column(1), tokenizer_path), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    head = len(ids) % capacity or capacity
                    for piece, stop in enumerate(range(head, len(ids) + 1, capacity)):
                        start = max(0, stop - capacity) if piece else 0
                        n = stop - start
                        rows.append((doc_id, piece, start, n, zlib.crc32(ids[start:stop]), part, int(seen[n])))
                        seen[n] += 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Place the tokens of every ``text``, each followed by ``end_id``, into few sequences.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Only documents longer than
    ``capacity`` are cut, into full pieces but for the first. A null text counts as empty and
    gives a piece with the end id alone. Repeated rows are packed each. Other columns are ignored.
    """
    ship_package_code()
    pieces = stage(cut_pieces(docs, tokenizer_path, end_id, capacity), "pieces")
    counts = stage(pieces.groupBy("part", "length").agg(F.count("*").alias("count")), "piece-counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy("length").agg(F.sum("count")).collect():  # at most one row per length
        histogram[length] = count
    table = place_table(plan_sequences(histogram), capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            length, nth = (batch.column(names.index(n)).to_numpy() for n in ("length", "nth"))
            row = np.searchsorted(table["key"], length * (1 << 40) + nth, side="right") - 1
            kept = [batch.column(names.index(n)) for n in ("doc_id", "piece", "start", "length", "ids_crc32")]
            sequence = table["sequence"][row] + nth - table["nth"][row]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(table["offset"][row])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(offsets, ["part", "length"]).withColumn("nth", F.col("nth") + F.col("before"))
    return numbered.mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
