"""Repairs invoice dates that the accepted layouts don't read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import REPAIR_LAYOUTS, read_date, year_month
from tillroll.operators.cleaning import clean_lines
from tillroll.schema import CLEAN_COLUMNS
from tillroll.storage import stage


def repaired_invoice_dates(raw: DataFrame, layouts: Sequence[str] = REPAIR_LAYOUTS) -> DataFrame:
    """Clean lines with dates read by further layouts or taken from the rest of the invoice.

    A line that no layout reads gets the moment found on most other lines of its invoice, the
    earliest among equals. ``date_source`` says where a date comes from: 'layout 1' and so on,
    'invoice', or NULL where there is none. Each date is read once: the clean lines are stored
    before they are split into dated and undated ones. The dated ones are not shuffled.
    """
    named = raw.withColumn("read", read_date(F.col("InvoiceDate").cast("string"), layouts))
    named = named.withColumn("date_source", F.concat(F.lit("layout "), F.col("read.number").cast("string")))
    if dict(raw.dtypes)["InvoiceDate"] == "string":
        named = named.withColumn("InvoiceDate", F.col("read.ts"))
    lines = stage(clean_lines(named, keep=("date_source",)), "dated-lines")
    dated = lines.where(F.col("invoice_ts").isNotNull())
    undated = lines.where(F.col("invoice_ts").isNull()).drop("invoice_ts", "year_month", "date_source")

    votes = dated.select("invoice_no", "invoice_ts").join(undated.select("invoice_no").distinct(), "invoice_no", "left_semi")
    counted = votes.groupBy("invoice_no", "invoice_ts").agg((-F.count(F.lit(1))).alias("order"))
    usual = counted.groupBy("invoice_no").agg(F.min(F.struct("order", "invoice_ts"))["invoice_ts"].alias("invoice_ts"))
    repaired = (
        undated.join(usual, "invoice_no", "left")
        .withColumn("year_month", year_month("invoice_ts"))
        .withColumn("date_source", F.when(F.col("invoice_ts").isNotNull(), "invoice"))
    )
    return dated.unionByName(repaired).select(*CLEAN_COLUMNS, "date_source")
