"""Column names and types of the raw and clean invoice line tables, and the guards on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The eight header names every delivery must carry (case-sensitive; order free).
REQUIRED_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("year_month", T.StringType()),
        T.StructField("is_return", T.BooleanType()),
    ]
)

CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)


def missing_columns(names, required=REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``names``, sorted by code point."""
    present = set(names)
    return sorted(n for n in required if n not in present)


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` naming the missing columns.

    Only the schema is inspected, so no Spark job runs.
    """
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    return df


def require_rows(df: DataFrame, what: str = "clean invoice lines") -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` when it has no row.

    ``isEmpty`` stops at the first row found, so this costs at most one partial scan.
    """
    if df.isEmpty():
        raise ValueError(f"no {what} remain")
    return df
