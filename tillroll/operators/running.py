"""Running counts and sums over a global order, computed without a single-task window.

A ``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one task; a
group that holds half of the data (one country, say) then makes one task do half of
the work. This operator instead

1. range-partitions the rows by (group, order), so a large group is cut into many
   partitions of similar size, and sorts each partition;
2. computes running values inside each partition in one pass (``mapInArrow``), along
   with the partition number and each row's position in it;
3. stages that result as a table in the shared checkpoint folder, so partition
   numbers stay fixed;
4. derives, per partition, how much of its first group lies in earlier partitions —
   a table with one row per partition, whose size is bounded by the partition count,
   so it is broadcast — and adds that offset to the rows of the partition's first group.

The order must be total (include unique keys as tie-breakers) for the result to be
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.runtime import ship_package_code
from tillroll.storage import stage

ship_package_code()

# Partition count above which the per-partition offset table is joined without broadcast.
MAX_BROADCAST_PARTITIONS = 200_000


def _local_running(group_cols: list[str], value_col: str | None, out_col: str):
    """Per-partition pass: partition number, position, and running value within each group."""

    def run(batches):
        pid = TaskContext.get().partitionId()
        seq0 = 0
        carry_key = None
        carry_val = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            vals = (
                np.ones(n, dtype=np.int64)
                if value_col is None
                else batch.column(value_col).to_pandas().fillna(0).to_numpy()
            )
            if group_cols:
                pdf = pd.DataFrame({c: batch.column(c).to_pandas() for c in group_cols})
                starts = np.zeros(n, dtype=bool)
                starts[0] = True
                for c in group_cols:
                    col = pdf[c]
                    prev = col.shift(1)
                    null_now, null_prev = col.isna().to_numpy(), prev.isna().to_numpy()
                    differ = (col != prev).to_numpy() & ~null_now & ~null_prev
                    starts[1:] |= (differ | (null_now != null_prev))[1:]
                first_key = tuple(None if pd.isna(v) else v for v in pdf[group_cols].iloc[0])
                last_key = tuple(None if pd.isna(v) else v for v in pdf[group_cols].iloc[-1])
            else:
                starts = np.zeros(n, dtype=bool)
                starts[0] = True
                first_key = last_key = ()
            # Rows continuing the previous batch's last group carry its running value.
            continues = carry_key is not None and first_key == carry_key
            if continues:
                starts[0] = False
            group_id = np.cumsum(starts)
            csum = np.cumsum(vals)
            first_idx = np.flatnonzero(starts)
            base = np.zeros(n, dtype=csum.dtype)
            if len(first_idx):
                before = np.concatenate([[0], csum[:-1]])[first_idx]
                base_by_group = np.concatenate([[0], before])
                base = base_by_group[group_id]
            running = csum - base
            if continues:
                running[group_id == 0] += carry_val
            extra = [
                pa.array(running),
                pa.array(np.full(n, pid, dtype=np.int32)),
                pa.array(np.arange(seq0, seq0 + n, dtype=np.int64)),
            ]
            seq0 += n
            carry_key = last_key
            carry_val = running[-1]
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + extra, names=list(batch.schema.names) + [out_col, "_pid", "_seq"]
            )

    return run


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    out_col: str,
    value_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``out_col``: the running count (or sum of ``value_col``) within each group.

    Rows are taken in the order ``order`` within each group; the result equals
    ``count(*)`` / ``sum(value_col)`` over ``Window.partitionBy(group).orderBy(order)``
    with a rows-up-to-current frame, but no task ever holds a whole group.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    sort_exprs = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *sort_exprs).sortWithinPartitions(*sort_exprs)

    value_type = T.LongType() if value_col is None else df.schema[value_col].dataType
    out_schema = T.StructType(
        df.schema.fields
        + [
            T.StructField(out_col, value_type),
            T.StructField("_pid", T.IntegerType()),
            T.StructField("_seq", T.LongType()),
        ]
    )
    local = sorted_df.mapInArrow(_local_running(group_cols, value_col, out_col), out_schema)
    # Stage the per-partition result so that partition numbers cannot change between
    # the summary below and the final join.
    local = stage(local, "running_total")

    g = F.struct(*[F.col(c) for c in group_cols]) if group_cols else F.lit(0)
    summary = local.groupBy("_pid").agg(
        F.min_by(g, F.col("_seq")).alias("first_g"),
        F.max_by(g, F.col("_seq")).alias("last_g"),
        F.max_by(F.col(out_col), F.col("_seq")).alias("last_total"),
    )
    # For partition p whose first group is g, the earlier rows of g are exactly the
    # trailing rows of the non-empty partitions just before p whose last group is g;
    # the running sum of their last-group totals, taken at the previous non-empty
    # partition, is the offset.
    w = Window.partitionBy("last_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per non-empty partition: ordering it in a single window is cheap.
    by_pid = Window.orderBy("_pid")
    with_cum = summary.withColumn("cum", F.sum("last_total").over(w))
    offsets = with_cum.select(
        "_pid",
        "first_g",
        F.when(
            F.lag("last_g").over(by_pid).eqNullSafe(F.col("first_g")), F.lag("cum").over(by_pid)
        ).alias("_offset"),
    )
    if n <= MAX_BROADCAST_PARTITIONS:
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, on="_pid", how="left")
    add = F.when(g.eqNullSafe(F.col("first_g")), F.coalesce(F.col("_offset"), F.lit(0))).otherwise(F.lit(0))
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col(out_col) + add).cast(value_type).alias(out_col),
    )
