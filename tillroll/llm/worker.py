"""Helpers for code that runs in Spark's Python workers."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

_STORE = "tillroll_worker_store"


def per_process(key: tuple, make: Callable):
    """``make()``, kept under ``key`` for as long as this Python process lives.

    Spark reuses its Python workers, so a tokenizer is loaded once per worker, not once per
    task. A module of its own holds the objects: functions that Spark ships by value get new
    globals in each task.
    """
    store = sys.modules.setdefault(_STORE, types.ModuleType(_STORE)).__dict__
    if key not in store:
        store[key] = make()
    return store[key]


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text each; a longer text gets a range of its own."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    row = 0
    while row < len(sizes):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield row, stop
        row = stop


def unused_name(wanted: str, taken: list[str]) -> str:
    """``wanted``, lengthened until no column in ``taken`` has that name in any letter case."""
    lower = {name.lower() for name in taken}
    while wanted.lower() in lower:
        wanted = f"{wanted}_"
    return wanted
