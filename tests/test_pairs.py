"""Pair counts against a count of each pair by itself."""

from collections import Counter
from itertools import combinations

import pytest

from tillroll.operators import pairs


@pytest.mark.parametrize("at_once", [pairs.PAIRS_AT_ONCE, 20])
def test_pairs_are_counted_in_one_table_or_in_bands(spark, at_once):
    sets = [(i, sorted({i % 7, i * i % 7, i // 5 % 7})) for i in range(60)]
    found = pairs.pair_counts(spark.createDataFrame(sets, "id long, items array<int>"), "id", 7, at_once).collect()
    expected = Counter(pair for _, items in sets for pair in combinations(items, 2))
    assert {(r.a, r.b): r.n for r in found} == expected and len(found) == len(expected)


def test_what_leaves_a_task_does_not_grow_with_the_sets():
    import pyarrow as pa

    sets = pa.RecordBatch.from_pydict({"band": [0] * 1000, "items": [[0, 1, 2]] * 1000})
    out = list(pairs._counter(3, 3)(iter([sets] * 20)))
    assert sum(batch.num_rows for batch in out) == 3
