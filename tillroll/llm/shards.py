"""Shuffled shards whose contents can be computed from a row's number alone."""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.row_numbers import number_rows
from tillroll.llm.worker import unused_name
from tillroll.runtime import ship_package_code

ROUNDS = 8


def _scramble(values: np.ndarray, key: int) -> np.ndarray:
    """A well-mixed 64-bit number for each value and key (the finalizer of splitmix64)."""
    x = values.astype(np.uint64) + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Where a keyed permutation of 0..size-1 sends each of ``numbers``.

    A number is a pair of digits on a grid just larger than ``size``. Each Feistel round adds a
    keyed hash of one digit to the other, which can be undone, so the whole is a permutation of
    the grid. Results beyond ``size`` go through it again until they fall inside.
    """
    out = numbers.astype(np.uint64)
    if size < 2:
        return out.astype(np.int64)
    high = np.uint64(isqrt(size - 1) + 1)
    low = np.uint64(-(-size // int(high)))
    keys = [int(k) for k in _scramble(np.arange(ROUNDS), (seed * 0x9E3779B97F4A7C15 + 1) % (1 << 64))]
    walking = np.arange(len(out))
    while len(walking):
        a, b = np.divmod(out[walking], low)
        for i, key in enumerate(keys):
            if i % 2:
                a = (a + _scramble(b, key) % high) % high
            else:
                b = (b + _scramble(a, key) % low) % low
        out[walking] = a * low + b
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def shard_rows(df: DataFrame, order: list[Column], shards: int, seed: int = 0) -> DataFrame:
    """``df`` with columns ``shard`` (0 to shards-1) and ``slot`` (place there, from 0).

    Rows are numbered in the given order, and the permuted number is dealt round the shards.
    So shard sizes differ by one row at most, the shuffle can be repeated, and
    ``permute(number, rows, seed)`` finds any row's place without reading the data. Rows that
    tie in ``order`` may swap places. An empty table gives an empty result. Existing columns
    called ``shard`` or ``slot`` are replaced.
    """
    ship_package_code()
    number = unused_name("row_number", df.columns)
    numbered = number_rows(df.drop("shard", "slot"), order, number)
    size = numbered.count()

    @F.pandas_udf("long")
    def target(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, seed))

    placed = numbered.withColumn(number, target(number))
    return placed.withColumns(
        {"shard": (F.col(number) % shards).cast("int"), "slot": F.floor(F.col(number) / shards).cast("long")}
    ).drop(number)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one folder ``shard=<n>`` of Parquet files with rows in slot order."""
    ranged = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ranged.write.partitionBy("shard").parquet(path)
