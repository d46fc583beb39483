"""Copies are found by all their bytes, and filters lose no fingerprint."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import exact_copies, quotient_filter

SCHEMA = "doc_id long, text string, print string, ROW string"


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), max_size=60), max_size=6))
def test_merged_filters_equal_one_count(parts):
    merger = quotient_filter.Merger()
    for part in parts:
        merger.add(quotient_filter.pack(*quotient_filter.count(np.array(part, np.uint64))))
    prints, times = merger.total()
    everything = [p for part in parts for p in part]
    assert dict(zip(prints.tolist(), times.tolist(), strict=True)) == {p: everything.count(p) for p in everything}


def test_large_counts_are_kept_in_full():
    prints, times = np.array([3, 2**63], np.uint64), np.array([254, 10**12])
    found = quotient_filter.unpack(quotient_filter.pack(prints, times))
    assert [a.tolist() for a in found] == [prints.tolist(), times.tolist()]


def test_copies(spark):
    """Made-up rows: letter case, other alphabets, nulls, repeated ids, and columns with clashing names."""
    rows = [(1, "Abc"), (2, "aBC"), (3, "abc "), (4, "É"), (5, "é"), (6, None), (7, ""), (None, ""), (8, "twice"), (8, "twice"), (None, "x"), (None, "X")]
    rows += [(100 + i, "many " * 50) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in rows], SCHEMA).repartition(5)
    found = exact_copies.mark_copies(docs).collect()
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    assert len(found) == len(rows)
    for text, ids in groups.items():
        same = [r for r in found if r.text_sha256 == hashlib.sha256(text).hexdigest()]
        assert sorted(str(r.doc_id) for r in same) == sorted(map(str, ids))
        keep = max((i for i in ids if i is not None), default=None)
        assert {(r.keep_id, r.group_size) for r in same} == {(keep, len(ids))}
        assert [r.doc_id for r in same if r.kept] == [keep]


def test_other_texts_with_one_fingerprint_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "fingerprint", lambda _: 7)
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "doc_id long, text string")
    prints = docs.select("doc_id", "text").mapInArrow(exact_copies._digests, "doc_id long, print long, sha256 binary")
    assert {r["print"] for r in prints.collect()} == {7}
    assert {r.doc_id: r.group_size for r in exact_copies.mark_copies(docs).collect()} == {1: 1, 2: 2, 3: 2}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_hardly_any_rows(spark, rows):
    found = exact_copies.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found] == [(i, i, 1, True) for i, _ in rows]
