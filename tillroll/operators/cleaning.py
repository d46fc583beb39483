"""Typing and cleaning of raw invoice lines, and the filters the reports share.

``clean_lines`` is one projection and one filter: it adds no shuffle, and Spark pushes
the price filter's column reads down to the scan. Every report starts from its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount
from tillroll.functions.parsing import (
    DATE_LAYOUTS,
    is_return,
    normalize_customer_id,
    parse_invoice_ts,
    parse_price,
    parse_quantity,
    year_month,
)
from tillroll.schema import CLEAN_COLUMNS, REQUIRED_COLUMNS, require_columns


def typed_columns(raw: DataFrame, layouts: Sequence[str] = DATE_LAYOUTS) -> list[Column]:
    """The eleven clean columns as expressions over the raw text columns."""
    # Text is parsed as text; a reader that inferred numbers still yields the same values.
    quantity = parse_quantity(F.col("Quantity").cast("string"))
    price = parse_price(F.col("UnitPrice").cast("string"))
    ts = parse_invoice_ts(F.col("InvoiceDate"), layouts)
    if dict(raw.dtypes).get("InvoiceDate", "string").startswith("timestamp"):
        ts = F.col("InvoiceDate").cast("timestamp_ntz")
    return [
        F.col("InvoiceNo").cast("string").alias("invoice_no"),
        F.col("StockCode").cast("string").alias("stock_code"),
        F.col("Description").cast("string").alias("description"),
        quantity.alias("quantity"),
        ts.alias("invoice_ts"),
        price.alias("unit_price"),
        normalize_customer_id(F.col("CustomerID").cast("string")).alias("customer_id"),
        F.col("Country").cast("string").alias("country"),
    ]


def clean_lines(raw: DataFrame, keep: tuple[str, ...] = (), layouts: Sequence[str] = DATE_LAYOUTS) -> DataFrame:
    """Type raw text lines into the eleven-column fact table.

    Only a price that does not read as a number removes a line; repeated lines,
    unreadable dates and quantities, and zero or negative prices stay. Extra input
    columns are dropped unless named in ``keep`` (for example ``source_file``). Dates are read by
    the first of ``layouts`` that fits (see :func:`tillroll.functions.parsing.layout_ts`).
    Raises ``ValueError`` naming missing required columns before any data is read.
    """
    require_columns(raw, REQUIRED_COLUMNS)
    typed = raw.select(*typed_columns(raw, layouts), *[F.col(k) for k in keep])
    out = typed.where(F.col("unit_price").isNotNull()).select(
        *[F.col(c) for c in CLEAN_COLUMNS[:8]],
        line_amount("quantity", "unit_price").alias("amount"),
        year_month("invoice_ts").alias("year_month"),
        is_return("quantity").alias("is_return"),
        *[F.col(k) for k in keep],
    )
    return out


def balance_small_input(df: DataFrame) -> DataFrame:
    """Round-robin an input that the scan reads with fewer tasks than the session has cores.

    Meant for jobs that do heavy per-line work once and reuse the result (the whole job,
    the answer summary): a small table stored as a few large row groups would otherwise
    be parsed by one or two tasks. An input with at least as many splits as cores, which
    is any large table, is returned unchanged, so this never adds a shuffle at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input as it is.
        return df
    return df.repartition(cores) if splits < cores else df


def sales(lines: DataFrame) -> DataFrame:
    """Lines with a positive quantity; a NULL quantity is no sale."""
    return lines.where(F.col("quantity") > 0)


def identified(lines: DataFrame) -> DataFrame:
    """Lines with a known customer."""
    return lines.where(F.col("customer_id").isNotNull())


def abroad(lines: DataFrame, home: str) -> DataFrame:
    """Lines whose country is known and differs exactly from ``home``."""
    return lines.where(F.col("country").isNotNull() & (F.col("country") != F.lit(home)))


def returns(lines: DataFrame) -> DataFrame:
    """Lines that are returns (negative quantity), whatever the invoice number says."""
    return lines.where(F.col("is_return"))


def identified_sales(lines: DataFrame) -> DataFrame:
    """Sales of known customers, the input of the customer rankings."""
    return identified(sales(lines))


def foreign_sales(lines: DataFrame, home: str = "United Kingdom") -> DataFrame:
    """Sales outside the home market."""
    return abroad(sales(lines), home)


def preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """A few lines to check the cleaning by eye; which lines is not fixed."""
    return lines.limit(n)
