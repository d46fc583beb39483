"""Approximate answers against exact ones, and the analytics with no reference SQL."""

import math
import os

import pytest
from tillroll import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def one(df):
    return tuple(df.collect()[0])


def test_preview_rows_come_from_clean_lines(spark, tables):
    lines = jobs.clean_invoice_lines(spark, tables)
    preview = jobs.preview_clean_lines(spark, tables).collect()
    assert len(preview) == 5
    clean = {tuple(r) for r in lines.collect()}
    assert all(tuple(r) in clean for r in preview)
