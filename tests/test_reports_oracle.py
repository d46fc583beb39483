"""Each report's Spark job against its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from oracle import compare, duckdb_rows
from tillroll import jobs
from tillroll.plans.sql import available, reference_sql

NAMES = [n for n in available() if hasattr(jobs, n)]
ORDERED = {
    "products_by_units",
    "customers_by_spend",
    "top_foreign_countries",
    "months_by_revenue",
    "top_customers_by_country",
    "products_by_revenue",
    "revenue_by_country",
}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, data_root, name, sf):
    tables = os.path.join(data_root, sf)
    df = getattr(jobs, name)(spark, tables)
    cols, expected = duckdb_rows(reference_sql(name), tables)
    assert df.columns == cols
    got = df.collect()
    assert compare(got, expected) == []
    if name in ORDERED:
        assert compare(got, expected, ordered=True) == []
