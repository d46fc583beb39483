"""Sorting, top-k and per-group ranking building blocks.

Ties are always broken by the grouping keys, ascending with NULL first, so every
ranking is deterministic. Measures sort descending with NULL last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def order_desc(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Sort by ``measure`` descending (NULL last), then ``keys`` ascending (NULL first).

    A global sort is planned as a range-partitioned exchange followed by per-partition
    sorts, so it scales with the number of output rows.
    """
    return df.orderBy(F.col(measure).desc_nulls_last(), *_asc(keys))


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int | None) -> DataFrame:
    """The ``k`` first rows of :func:`order_desc`, or all rows when ``k`` is None.

    With a literal ``k`` Spark plans ``TakeOrderedAndProject``: each task keeps only
    its own top ``k`` rows, so no full sort happens.
    """
    ordered = order_desc(df, measure, keys)
    return ordered if k is None else ordered.limit(k)


def rank_column(group: Sequence[str], measure: str, keys: Sequence[str]) -> Column:
    """``row_number`` within ``group`` by ``measure`` descending, then ``keys`` ascending."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc_nulls_last(), *_asc(keys))
    return F.row_number().over(w)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], measure: str, keys: Sequence[str], n: int
) -> DataFrame:
    """Rows ranked ``1..n`` within each group (no shared ranks), with a ``rank`` column.

    The filter on a literal bound makes Spark plan ``WindowGroupLimit`` on both sides of
    the shuffle: each map task forwards at most ``n`` rows per group, so even a group
    that holds most of the data costs only ``n`` rows per task after the exchange.
    """
    ranked = df.withColumn("rank", rank_column(group, measure, keys))
    return ranked.where(F.col("rank") <= F.lit(n))
