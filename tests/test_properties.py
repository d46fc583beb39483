"""Answers do not depend on ANSI mode or partitioning, and the reports agree with each other."""

import os
from decimal import Decimal

import pytest

from tillroll import jobs
from tillroll.plans import reports

NAMES = ["clean_invoice_lines", "total_revenue", "months_by_revenue", "return_rate", "top_customers_by_country",
         "products_by_revenue", "lines_per_invoice", "invoice_date_parsing", "price_parsing"]


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def snapshot(spark, tables):
    return {name: sorted(map(tuple, getattr(jobs, name)(spark, tables).collect()), key=repr) for name in NAMES}


def test_same_answers_without_ansi_and_with_other_partitioning(spark, tables):
    base = snapshot(spark, tables)
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert snapshot(spark, tables) == base
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_reports_agree(spark, tables):
    lines = jobs.clean_invoice_lines(spark, tables)
    total = Decimal(str(reports.total_revenue(lines).collect()[0][0]))
    by_month = sum(Decimal(str(r.revenue)) for r in reports.months_by_revenue(lines).collect() if r.revenue is not None)
    by_product = sum(Decimal(str(r.revenue)) for r in reports.products_by_revenue(lines).collect() if r.revenue is not None)
    assert by_month == total and by_product == total
    assert reports.return_rate(lines).collect()[0].n_invoices == reports.invoice_count(lines).collect()[0][0]
    dim = reports.product_dimension(lines)
    assert dim.count() == dim.select("stock_code").distinct().count()
    sizes = reports.invoice_size_distribution(lines).collect()
    assert sum(r.n_invoices for r in sizes) == reports.invoice_count(lines).collect()[0][0]


def test_repeated_rows_are_found_without_shuffling_all_rows(spark):
    """Made-up rows; only hashes of all rows and the repeated rows themselves are dealt out."""
    from tillroll.plans.quality import RAW_COLUMNS, repeated_lines

    rows = [tuple(f"{c}{i}" for c in RAW_COLUMNS) for i in range(500)]
    rows += rows[:3] + rows[:1] + [(None,) * 9] * 2
    found = repeated_lines(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS)))
    assert {r.InvoiceNo: r.n_copies for r in found.collect()} == {"InvoiceNo0": 3, "InvoiceNo1": 2, "InvoiceNo2": 2, None: 2}
    assert "bitmap_construct_agg" in found._jdf.queryExecution().optimizedPlan().toString()
