"""Consecutive row numbers over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.worker import unused_name
from tillroll.storage import stage


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with a column ``name`` that counts its rows from 0 in the given order.

    Rows are range-partitioned and sorted, then written once. Each row keeps its place within
    its partition; one offset per partition (a table as short as the number of partitions)
    turns that into a place in the whole table. Rows that tie in ``order`` get numbers in any
    order. They are spread over partitions, so a value that many rows share is no hot spot.
    """
    tie, at, part, before = (unused_name(c, [*df.columns, name]) for c in ("_tie", "_at", "_part", "_before"))
    ranged = df.withColumn(tie, F.monotonically_increasing_id()).repartitionByRange(*order, F.col(tie))
    placed = stage(
        ranged.sortWithinPartitions(*order, F.col(tie)).drop(tie).withColumn(at, F.monotonically_increasing_id()),
        "row-numbers",
    )
    number = F.shiftright(at, 33)
    sizes = placed.groupBy(number.alias(part)).agg(F.count("*").alias("rows"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(part, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(before))
    numbered = placed.withColumn(part, number).join(F.broadcast(offsets), part)
    place = F.col(at).bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn(name, F.col(before) + place).drop(part, at, before)
