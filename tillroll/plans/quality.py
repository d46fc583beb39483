"""Data quality views of raw invoice lines: how each text field reads, and what cleaning drops.

The parsing audits first collapse the raw table to its distinct texts with a count
(a partial aggregation on each task, then one shuffle of distinct values), and only
then apply the parsers, so the regular expressions run once per distinct text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import (
    date_pattern_name,
    normalize_customer_id,
    parse_invoice_ts,
    parse_price,
    parse_quantity,
    year_month,
)
from tillroll.schema import REQUIRED_COLUMNS

RAW_COLUMNS = REQUIRED_COLUMNS + ("source_file",)

#: Hashes of repeated rows are told apart by so many places, one bit each.
HASH_PLACES = 1 << 29


def _text_counts(raw: DataFrame, column: str) -> DataFrame:
    return (
        raw.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def invoice_date_parsing(raw: DataFrame) -> DataFrame:
    """Every distinct invoice date text, how it reads, which layout reads it, and how often."""
    counts = _text_counts(raw, "InvoiceDate")
    ts = parse_invoice_ts(F.col("InvoiceDate"))
    return counts.select(
        "InvoiceDate",
        ts.alias("invoice_ts"),
        year_month(ts).alias("year_month"),
        date_pattern_name("InvoiceDate").alias("pattern"),
        "n_lines",
    )


def quantity_parsing(raw: DataFrame) -> DataFrame:
    """Every distinct quantity text and the integer it reads as."""
    counts = _text_counts(raw, "Quantity")
    return counts.select("Quantity", parse_quantity("Quantity").alias("quantity_read"), "n_lines")


def price_parsing(raw: DataFrame) -> DataFrame:
    """Every distinct unit price text and the double it reads as (NULL drops the line)."""
    counts = _text_counts(raw, "UnitPrice")
    return counts.select("UnitPrice", parse_price("UnitPrice").alias("unit_price"), "n_lines")


def customer_id_normalization(raw: DataFrame) -> DataFrame:
    """Every distinct customer number text and the identifier it becomes."""
    counts = _text_counts(raw, "CustomerID")
    return counts.select(
        "CustomerID", normalize_customer_id(F.col("CustomerID")).alias("customer_id"), "n_lines"
    )


def rejected_price_lines(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, unchanged, with the reason: 'missing' or 'unreadable'.

    Together with the clean lines these account for every raw row exactly once.
    """
    reason = F.when(F.col("UnitPrice").isNull(), F.lit("missing")).otherwise(F.lit("unreadable"))
    return raw.where(parse_price("UnitPrice").isNull()).select(*RAW_COLUMNS, reason.alias("reason"))


def unparsed_date_values(raw: DataFrame) -> DataFrame:
    """Date texts of kept lines that neither accepted layout reads, with their line counts."""
    kept = raw.where(parse_price("UnitPrice").isNotNull() & F.col("InvoiceDate").isNotNull())
    counts = kept.groupBy("InvoiceDate").agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.where(parse_invoice_ts(F.col("InvoiceDate")).isNull())


def null_profile(raw: DataFrame) -> DataFrame:
    """Missing values per raw column; empty or white-space text is not missing.

    One pass computes every count; the single result row is then turned into one row
    per column.
    """
    counts = raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(RAW_COLUMNS)],
    )
    pairs = ", ".join(f"'{c}', null_{i}" for i, c in enumerate(RAW_COLUMNS))
    return counts.select(
        F.expr(f"stack({len(RAW_COLUMNS)}, {pairs}) as (column_name, n_null)"), "n_rows"
    ).select("column_name", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"))


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Raw rows that occur more than once (all nine columns equal, NULL equal to NULL).

    Only hashes of all rows are shuffled at first. Those found twice set a bit in a broadcast table
    of at most 64 MB; rows without a bit can't be repeated, and only the others are compared whole.
    """
    place = F.pmod(F.xxhash64(*RAW_COLUMNS), F.lit(HASH_PLACES))
    hashed = raw.select(F.xxhash64(*RAW_COLUMNS).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    found = hashed.where("n > 1").select(F.pmod("hash", F.lit(HASH_PLACES)).alias("place"))
    bits = found.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    placed = raw.select(*RAW_COLUMNS, place.alias("place")).join(F.broadcast(bits), F.bitmap_bucket_number("place") == F.col("bucket"))
    at = F.bitmap_bit_position("place").cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    maybe = placed.where(F.getbit(byte, at % 8) == 1)
    return (
        maybe.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )
