"""Every headline report on a small hand-made table whose answers are worked out by hand.

The rows are made up for the test. They hold a repeated line, a renamed product, a
mixed sale and return, a half-cent amount, a return-only customer, an unreadable date,
a missing price, zero and missing quantities, negative and zero prices, a tie, and a
'C' invoice prefix that is not a return.
"""

import pytest

from tillroll import clean_lines
from tillroll.plans import pipeline, reports

HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
ROWS = [
    ("A1", "P1", "Mug", "6", "12/1/2023 8:26", "2.50", "1", "United Kingdom"),
    ("A1", "P1", "Mug", "6", "12/1/2023 8:26", "2.50", "1", "United Kingdom"),
    ("A1", "P2", "Lamp", "2", "12/1/2023 8:26", "10.00", "1", "United Kingdom"),
    ("A2", "P1", "Mug blue", "10", "2024-01-05 09:00:00", "2.50", "2", "France"),
    ("A2", "P2", "Lamp", "-1", "2024-01-05 09:00:00", "10.00", "2", "France"),
    ("A3", "P3", None, "3", "1/6/2024 10:00", "0.415", None, "Spain"),
    ("C4", "P2", "Lamp", "-2", "1/7/2024 11:00", "10.00", "3", "Spain"),
    ("A5", "P4", "Tray", "5", "not a date", "5.00", "4", "France"),
    ("A6", "P4", "Tray", "1", "12/2/2024 12:00", None, "5", "Italy"),
    ("A7", "P4", "Tray", "0", "12/2/2024 13:00", "5.00", "6", "Italy"),
    ("A7", "P4", "Tray", None, "12/2/2024 13:00", "5.00", "6", "Italy"),
    (None, "P2", "Lamp", "1", "12/3/2024 9:00", "10.00", "7", None),
    ("A8", None, "Fee", "1", "12/4/2024 9:00", "-4.00", "8", "France"),
    ("A9", "P1", "Mug", "4", "12/5/2024 9:00", "0.00", "9", "France"),
    ("B1", "P5", "Pen", "1", "2/1/2024 9:00", "7.00", "10", "Germany"),
    ("B2", "P5", "Pen", "1", "2/1/2024 9:00", "7.00", "11", "Norway"),
    ("B3", "P5", "Pen", "1", "2/1/2024 9:00", "3.00", "12", "Japan"),
    ("C5", "P5", "Pen", "1", "2/1/2024 9:00", "2.00", "13", "Peru"),
]


@pytest.fixture(scope="module")
def lines(spark):
    raw = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in HEADER))
    return clean_lines(raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_keeps_all_but_missing_price(lines):
    assert lines.count() == 17


def test_scalar_reports(lines):
    assert rows(reports.invoice_count(lines)) == [(13,)]
    assert rows(reports.customer_count(lines)) == [(12,)]
    assert rows(reports.total_revenue(lines)) == [(126.24,)]
    assert rows(reports.average_ticket(lines)) == [(11.48,)]
    assert rows(reports.lines_per_invoice(lines)) == [(0, 3, 1.23)]
    assert rows(reports.return_rate(lines)) == [(2, 13, 15.38)]


def test_products_by_units(lines):
    assert rows(reports.products_by_units(lines)) == [
        ("P1", "Mug", 16),
        ("P1", "Mug blue", 10),
        ("P4", "Tray", 5),
        ("P5", "Pen", 4),
        ("P2", "Lamp", 3),
        ("P3", None, 3),
        (None, "Fee", 1),
    ]


def test_customers_by_spend(lines):
    assert rows(reports.customers_by_spend(lines)) == [
        ("1", 50.0), ("2", 25.0), ("4", 25.0), ("7", 10.0), ("10", 7.0),
        ("11", 7.0), ("12", 3.0), ("13", 2.0), ("9", 0.0), ("8", -4.0),
    ]


def test_top_foreign_countries(lines):
    assert rows(reports.top_foreign_countries(lines)) == [
        ("France", 46.0), ("Germany", 7.0), ("Norway", 7.0), ("Japan", 3.0), ("Peru", 2.0),
    ]


def test_months_by_revenue(lines):
    assert rows(reports.months_by_revenue(lines)) == [
        ("2023-12", 50.0), ("2024-01", 26.24), (None, 25.0), ("2024-02", 19.0), ("2024-12", 6.0),
    ]


def test_top_customers_by_country(lines):
    assert rows(reports.top_customers_by_country(lines)) == [
        (None, "7", 10.0, 1),
        ("France", "2", 25.0, 1),
        ("France", "4", 25.0, 2),
        ("France", "9", 0.0, 3),
        ("Germany", "10", 7.0, 1),
        ("Japan", "12", 3.0, 1),
        ("Norway", "11", 7.0, 1),
        ("Peru", "13", 2.0, 1),
        ("United Kingdom", "1", 50.0, 1),
    ]


def test_product_dimension_and_revenue(lines):
    assert sorted(rows(reports.product_dimension(lines)), key=lambda r: (r[0] is not None, r[0])) == [
        (None, "Fee"), ("P1", "Mug"), ("P2", "Lamp"), ("P3", None), ("P4", "Tray"), ("P5", "Pen"),
    ]
    expected = [
        ("P1", 55.0, "Mug"), ("P2", 30.0, "Lamp"), ("P4", 25.0, "Tray"),
        ("P5", 19.0, "Pen"), ("P3", 1.24, None), (None, -4.0, None),
    ]
    assert rows(reports.products_by_revenue(lines)) == expected
    assert rows(reports.products_by_revenue_join(lines)) == expected


def test_answer_summary_values(lines):
    values = dict((q, v) for q, _, v in rows(pipeline.answer_summary(lines)))
    assert values == {
        1: "13",
        2: "12",
        3: "126.24",
        4: "Mug (16)",
        5: "1 (50.00)",
        6: "France, Germany, Norway, Japan, Peru",
        7: "11.48",
        8: "0, 3, 1.23",
        9: "2023-12 (50.00)",
        10: "15.38% (2 of 13)",
    }


def test_returns_only_gives_null_scalars_and_empty_rankings(spark):
    # Made up for the test: every line is a return.
    raw = spark.createDataFrame(
        [("R1", "P1", "Mug", "-1", "12/1/2023 8:26", "2.50", "1", "France")],
        ", ".join(f"{c} string" for c in HEADER),
    )
    lines = clean_lines(raw)
    assert rows(reports.total_revenue(lines)) == [(None,)]
    assert rows(reports.average_ticket(lines)) == [(None,)]
    assert rows(reports.customers_by_spend(lines)) == []
    assert rows(reports.return_rate(lines)) == [(1, 1, 100.0)]


def test_percentage_rounds_half_to_even(spark):
    # 1 invoice with a return out of 32 is 3.125%, which rounds to 3.12.
    data = [(f"I{i}", "P1", "Mug", "-1" if i == 0 else "1", "12/1/2023 8:26", "1.00", "1", "France") for i in range(32)]
    lines = clean_lines(spark.createDataFrame(data, ", ".join(f"{c} string" for c in HEADER)))
    assert rows(reports.return_rate(lines)) == [(1, 32, 3.12)]
