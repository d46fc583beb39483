"""Counts how often two things stand in one set, such as products in one basket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.runtime import ship_package_code

#: Pairs that a task has counters for at once, 4 bytes each.
PAIRS_AT_ONCE = 1 << 25


def _counter(n_items: int, band_size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, first = None, -1

        def counted() -> Iterator[pa.RecordBatch]:
            for start in range(0, len(counts), 256):
                rows = range(start, min(start + 256, len(counts)))
                later = [counts[row, first + row + 1 :] for row in rows]
                numbers = pa.array([first + row for row in rows], pa.int32())
                yield pa.RecordBatch.from_arrays([numbers, pa.array(later, pa.list_(pa.int32()))], ["a", "counts"])

        for batch in batches:
            for band, row in zip(batch.column("band").to_pylist(), batch.column("items"), strict=True):
                if band * band_size != first:
                    if counts is not None:
                        yield from counted()
                    first = band * band_size
                    counts = np.zeros((min(band_size, n_items - first), n_items), np.int32)
                items = row.values.to_numpy()
                here = items[(items >= first) & (items < first + len(counts))] - first
                counts[np.ix_(here, items)] += 1
        if counts is not None:
            yield from counted()

    return count


def pair_counts(sets: DataFrame, key: str, n_items: int, at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """In how many ``sets`` the numbers ``a`` < ``b`` stand together (``n``), for pairs that do.

    ``items`` holds each set's different numbers, from 0 to ``n_items`` - 1; ``key`` names the set.
    A task adds up all its sets in one table of counters, so what leaves it depends on the number
    of items and not on that of sets. A table for more than ``at_once`` pairs is made in bands of rows.
    """
    ship_package_code()
    band_size = min(max(at_once // max(n_items, 1), 1), max(n_items, 1))
    bands = F.sequence(F.lit(0), F.lit((max(n_items, 1) - 1) // band_size))
    # Few bytes hold many pairs, so the sets are dealt by number and not by size.
    dealt = sets.where(F.size("items") > 1).repartition(2 * sets.sparkSession.sparkContext.defaultParallelism, key)
    dealt = dealt.select("items", F.explode(bands).alias("band")).sortWithinPartitions("band")
    parts = dealt.mapInArrow(_counter(n_items, band_size), "a int, counts array<int>").repartition("a")
    found = parts.select("a", F.posexplode("counts").alias("at", "n")).where("n > 0")
    return found.select("a", (F.col("a") + F.col("at") + 1).alias("b"), "n").groupBy("a", "b").agg(F.sum("n").alias("n"))
