"""Physical plans: top-k and top-N per group are bounded, scans are pruned, no Python in reports."""

import os

import pytest

from tillroll import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, tables):
    assert "TakeOrderedAndProject" in plan(jobs.top_foreign_countries(spark, tables))


def test_top_n_per_group_is_window_group_limit(spark, tables):
    p = jobs.top_customers_by_country(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize(
    "name",
    ["invoice_count", "total_revenue", "products_by_units", "customers_by_spend", "months_by_revenue",
     "return_rate", "top_customers_by_country", "products_by_revenue", "revenue_by_country"],
)
def test_reports_run_no_python(spark, tables, name):
    p = plan(getattr(jobs, name)(spark, tables))
    assert "EvalPython" not in p and "MapInArrow" not in p and "MapInPandas" not in p


def test_scan_reads_only_needed_columns(spark, tables):
    p = plan(jobs.customer_count(spark, tables))
    read_schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "CustomerID" in read_schema and "Description" not in read_schema and "Country" not in read_schema
