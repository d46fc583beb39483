"""Product reports, matched returns, repaired dates and reconciled deliveries, with answers worked out by hand.

All lines are made up for the tests.
"""

import datetime as dt

import pytest

from tillroll import clean_lines
from tillroll.functions.parsing import layout_ts
from tillroll.plans import dates, deliveries, products, returns
from tillroll.schema import REQUIRED_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS)


def raw_lines(spark, rows):
    """Raw lines from (invoice, code, description, quantity, date, price, customer)."""
    return spark.createDataFrame([(*row, "France") for row in rows], SCHEMA)


def test_layouts_read_whole_and_real_dates_only(spark):
    texts = ["13/2/2024 9:05", "2/13/2024 9:05", "30/2/2024 9:05", "13/2/2024 9:05 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(layout_ts("t", "d/M/yyyy H:mm")).collect()] == [dt.datetime(2024, 2, 13, 9, 5), None, None, None]
    assert df.select(layout_ts("t", "d/M/yyyy H:mm")).schema[0].dataType.simpleString() == "timestamp_ntz"
    short = spark.createDataFrame([("7.3.24",), ("70324",)], "t string").select(layout_ts("t", "d.M.yy"))
    assert [r[0] for r in short.collect()] == [dt.datetime(2024, 3, 7), None]
    with pytest.raises(ValueError, match="yyyy H"):
        layout_ts("t", "yyyy H")


def test_clean_lines_takes_layouts(spark):
    raw = raw_lines(spark, [("A", "P", "Mug", "1", "13/2/2024 9:05", "1", "1")])
    assert clean_lines(raw).first().year_month is None
    assert clean_lines(raw, layouts=["d/M/yyyy H:mm"]).first().year_month == "2024-02"


def test_dates_come_from_the_rest_of_the_invoice(spark):
    days = {"A": ["1/5/2024 9:00", "1/6/2024 9:00", "2024-01-06 09:00:00", "?", None], "B": ["1/9/2024 9:00", "1/8/2024 9:00", "x"], "C": ["x"]}
    rows = [(inv, f"P{i}", "Mug", "1", day, "1", "1") for inv, all_days in days.items() for i, day in enumerate(all_days)]
    rows += [(None, "P0", "Mug", "1", "13/1/2024 9:00", "1", "1"), (None, "P1", "Mug", "1", "x", "1", "1"), ("A", "P9", "Mug", "1", "1/5/2024 9:00", "x", "1")]
    found = {(r.invoice_no, r.stock_code): (r.invoice_ts and r.invoice_ts.day, r.year_month, r.date_source) for r in dates.repaired_invoice_dates(raw_lines(spark, rows)).collect()}
    assert found == {
        ("A", "P0"): (5, "2024-01", "layout 1"), ("A", "P1"): (6, "2024-01", "layout 1"), ("A", "P2"): (6, "2024-01", "layout 2"),
        ("A", "P3"): (6, "2024-01", "invoice"), ("A", "P4"): (6, "2024-01", "invoice"),
        ("B", "P0"): (9, "2024-01", "layout 1"), ("B", "P1"): (8, "2024-01", "layout 1"), ("B", "P2"): (8, "2024-01", "invoice"),
        ("C", "P0"): (None, None, None), (None, "P0"): (13, "2024-01", "layout 3"), (None, "P1"): (None, None, None),
    }


def test_returns_find_the_latest_earlier_sale(spark):
    sale = lambda inv, day, code="P", customer="1": (inv, code, "Mug", "2", day, "1", customer)
    back = lambda inv, day, code="P", customer="1": (inv, code, "Mug", "-1", day, "1", customer)
    rows = [
        sale("S1", "1/1/2024 9:00"), sale("S3", "1/5/2024 9:00"), sale("S2", "1/5/2024 9:00"), sale(None, "1/5/2024 9:00"), sale("S4", "1/5/2024 12:00"),
        back("R1", "1/5/2024 10:00"), back("R1", "1/5/2024 10:00"), back("R2", "1/5/2024 9:00"), back("R3", "1/4/2024 23:00"), back("R4", "3/1/2024 8:00"),
        back("R5", "12/31/2023 9:00"), back("R6", "?"), back("R7", "1/9/2024 9:00", "Q"), back("R8", "1/9/2024 9:00", customer=None), sale("S5", "1/8/2024 9:00", customer=None),
    ]
    found = sorted((r.invoice_no, r.sale_invoice_no, r.days_since_sale) for r in returns.returns_matched_to_sales(clean_lines(raw_lines(spark, rows))).collect())
    assert found == [
        ("R1", "S2", 0), ("R1", "S2", 0), ("R2", "S2", 0), ("R3", "S1", 3), ("R4", "S4", 56), ("R5", None, None), ("R6", None, None), ("R7", None, None), ("R8", None, None),
    ]


def test_the_search_for_sales_is_stored(spark):
    """It runs in tasks of its own size, so what is left for the result is a join."""
    rows = [("S", "A", "Mug", "2", "1/1/2024 9:00", "1", "1"), ("R", "A", "Mug", "-1", "1/2/2024 9:00", "1", "1")]
    found = returns.returns_matched_to_sales(clean_lines(raw_lines(spark, rows)))
    assert [(r.sale_invoice_no, r.days_since_sale) for r in found.collect()] == [("S", 1)]
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_spellings_of_one_product_are_merged(spark):
    rows = [
        ("1", "85a", "Café  mug", "2", "x", "1.50", "1"), ("2", " 85A ", "CAFÉ MUG ", "1", "x", "1.50", "1"), ("3", "85A", "Blue mug", "-4", "x", "1.50", "1"),
        ("4", "85A", None, "1", "x", "2.00", "1"), ("5", " ", "Nothing", "1", "x", "1", "1"), ("6", None, "Fee", "1", "x", "1", "1"), ("7", "9", "b", "-1", "x", "1", "1"), ("8", "9", "A", "-1", "x", "1", "1"),
    ]
    lines = clean_lines(raw_lines(spark, rows))
    assert sorted(tuple(r) for r in products.product_master(lines).collect()) == [("85A", "CAFÉ MUG", 3, 4, 6.5), ("9", "A", 1, 0, 0.0)]
    assert {r.stock_code: r.product_code for r in products.product_codes(lines).collect()} == {"85a": "85A", " 85A ": "85A", "85A": "85A", " ": None, "9": "9"}


def test_prices_far_from_the_usual_one(spark):
    prices = ["0.07", "0.07", "0.07", "0.7", "0.71", "0.007", "0.0069", "-5", "0"]
    rows = [(str(i), "P", "Mug", "3", "x", price, "1") for i, price in enumerate(prices)] + [("n", "P", "Mug", "x", "x", "9", "1"), ("o", None, "Mug", "1", "x", "99", "1")]
    found = sorted((r.invoice_no, r.typical_price, r.typical_amount and float(r.typical_amount)) for r in products.mispriced_lines(clean_lines(raw_lines(spark, rows))).collect())
    assert found == [("4", 0.07, 0.21), ("6", 0.07, 0.21), ("n", 0.07, None)]


def test_stock_classes(spark):
    rows = [("1", "A", "", "8", f"{month}/1/2024 9:00", "2.50", "1") for month in (1, 2, 3, 4)]
    rows += [("2", "B", "", "16", "2/1/2024 9:00", "1", "1"), ("3", "C", "", "1", "x", "4", "1"), ("4", "D", "", "1", "1/1/2024 9:00", "-4", "1"), ("5", None, "", "1", "1/1/2024 9:00", "4", "1")]
    found = {r.stock_code: (r.revenue, r.value_class, r.variation and round(r.variation, 6), r.demand_class) for r in products.product_stock_classes(clean_lines(raw_lines(spark, rows))).collect()}
    assert found == {"A": (80.0, "A", 0.0, "X"), "B": (16.0, "B", 1.732051, "Z"), "C": (4.0, "C", None, "Z"), "D": (-4.0, "C", 1.732051, "Z")}


def test_causes_of_revenue_change(spark):
    rows = [
        ("1", "a", "", "2", "1/1/2023 9:00", "1.25", "1"), ("2", " A", "", "2", "1/1/2023 9:00", "1.26", "1"), ("3", "A", "", "6", "1/1/2024 9:00", "2", "1"),
        ("4", "N", "", "3", "1/1/2024 9:00", "2", "1"), ("5", "D", "", "3", "1/1/2023 9:00", "2", "1"), ("6", "D", "", "-1", "1/1/2024 9:00", "2", "1"),
        ("7", "H", "", "2", "1/1/2023 9:00", "0.005", "1"), ("7", "H", "", "2", "1/1/2023 9:00", "0", "1"), ("8", "H", "", "2", "1/1/2024 9:00", "1", "1"),
        ("9", "X", "", "1", "x", "1", "1"), ("9", "X", "", "1", "1/1/2022 9:00", "1", "1"), ("9", None, "", "1", "1/1/2024 9:00", "1", "1"),
    ]
    found = products.revenue_change_causes(clean_lines(raw_lines(spark, rows)))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A", 4, 6, 5.02, 12.0, 2.51, 4.47), ("D", 3, 0, 6.0, 0.0, -6.0, 0.0), ("H", 4, 2, 0.01, 2.0, -0.01, 2.0), ("N", 0, 3, 0.0, 6.0, 6.0, 0.0),
    ]


def test_reconciled_deliveries(spark):
    raw = spark.createDataFrame([(f,) for f, n in (("ok", 2), ("cut", 1), ("more", 3), ("quiet", 1), ("stray", 1)) for _ in range(n)], "source_file string")
    manifest = spark.createDataFrame([(f,) for f in ("ok", "cut", "more", "quiet", "empty")], "file_name string")
    controls = spark.createDataFrame([("ok", 2), ("cut", 5), ("more", 1), ("empty", 0), ("lost", 4), ("stray", 1)], "file_name string, lines_sent long")
    found = deliveries.delivery_reconciliation(raw, manifest, controls)
    assert {tuple(r) for r in found.collect()} == {
        ("ok", 2, 2, 0, "complete"), ("cut", 5, 1, 4, "incomplete"), ("more", 1, 3, -2, "surplus"), ("quiet", None, 1, None, "unannounced"),
        ("empty", 0, 0, 0, "complete"), ("lost", 4, 0, 4, "not delivered"), ("stray", 1, 1, 0, "complete"),
    }
    assert [r.file_name for r in deliveries.files_to_request(found).collect()] == ["cut", "lost"]
