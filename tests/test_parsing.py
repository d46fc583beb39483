"""How single text fields read: dates, quantities, prices, customer numbers and amounts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import money, parsing


def read(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates(spark):
    values = ["12/1/2023 8:26", "03/05/2024 07:08", "2024-03-05 07:08:09", "13/5/2024 7:08", "3/5/24 7:08",
              "3/5/2024 7:08:09", "2024-03-05T07:08:09", " ", "n/a", "2/30/2024 1:00", "2/29/2024 23:59",
              "2024-02-30 00:00:00", "12/1/2023 8:26\n", None]
    assert read(spark, values, parsing.parse_invoice_ts) == [
        dt.datetime(2023, 12, 1, 8, 26), dt.datetime(2024, 3, 5, 7, 8), dt.datetime(2024, 3, 5, 7, 8, 9),
        None, None, None, None, None, None, None, dt.datetime(2024, 2, 29, 23, 59), None, None, None,
    ]
    assert read(spark, ["12/1/2023 8:26", "2024-03-05 07:08:09", "x"], parsing.date_pattern_name) == [
        "M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss", None,
    ]


def test_dates_are_read_by_a_cast(spark):
    """Cutting a date into its fields costs twice as much; only second 60 needs it."""
    dates = spark.createDataFrame([("2024-03-05 07:08:60",), ("0/5/2024 7:08",), ("2/9/0004 1:00",)], "v string")
    read_dates = dates.select(parsing.parse_invoice_ts("v"))
    assert [r[0] for r in read_dates.collect()] == [dt.datetime(2024, 3, 5, 7, 9), None, dt.datetime(4, 2, 9, 1, 0)]
    plan = dates.select(parsing.layout_ts("v", parsing.SLASH_DATE_FORMAT))._jdf.queryExecution().optimizedPlan().toString()
    assert "make_timestamp" not in plan and "as timestamp_ntz" in plan


def test_quantities(spark):
    values = ["2.7", "-3.0", " 6", "12 ", "1e2", "x", "n/a", "2147483647", "2147483648", "-2.9", None]
    assert read(spark, values, parsing.parse_quantity) == [2, -3, 6, 12, 100, None, None, 2147483647, None, -2, None]


def test_prices(spark):
    values = [" 2.50", "0.415", "1,25", "£3.10", "N/A", "x", "-1.5", ".5", "5.", "NaN", "2.5d", "1e-2", None]
    assert read(spark, values, parsing.parse_price) == [2.5, 0.415, None, None, None, None, -1.5, 0.5, 5.0, None, None, 0.01, None]


def test_customer_numbers(spark):
    values = ["20417", "20417.0", "007", "5.0.0", " 42.0", None]
    assert read(spark, values, parsing.normalize_customer_id) == ["20417", "20417", "007", "5.0", " 42", None]


@pytest.mark.parametrize(
    "quantity, price, amount",
    [(3, 0.415, Decimal("1.24")), (1, 1.005, Decimal("1.01")), (3, 1.855, Decimal("5.56")), (-2, 10.0, Decimal("-20.00")), (None, 2.0, None)],
)
def test_line_amount_rounds_the_double_product(spark, quantity, price, amount):
    df = spark.createDataFrame([(quantity, price)], "q int, p double")
    assert df.select(money.line_amount("q", "p")).collect()[0][0] == amount
