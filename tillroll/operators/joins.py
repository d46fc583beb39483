"""Joins against a side that is usually small, broadcast only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count that is broadcast to every task; beyond it Spark's shuffle join is used.
MAX_BROADCAST_ROWS = 1_000_000


def join_checked(
    big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it has at most ``max_rows`` rows.

    The count runs one small job over ``small`` (a manifest-sized or aggregated table).
    Under the limit the join is a broadcast hash join, so ``big`` is not shuffled and a key
    holding much of ``big`` costs nothing extra; over it, Spark plans a shuffle join and
    adaptive execution splits skewed partitions.
    """
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on=on, how=how)
