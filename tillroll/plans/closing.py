"""Monthly accounts that stay as they are once a month is closed.

A month stays open for some days after its end, so that files on their way can still arrive.
Lines that arrive later are booked as corrections in the earliest month still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import year_month
from tillroll.operators.cleaning import clean_lines
from tillroll.plans.deliveries import deduplicated_deliveries
from tillroll.sinks import CSV_OPTIONS, plain_decimals


def month_end_close(raw: DataFrame, manifest: DataFrame, grace_days: int = 10) -> DataFrame:
    """Sales, returns and lines per month of booking and month of sale.

    A line is booked in its own month, or in the month of the moment ``grace_days`` before its
    file arrived if that is later. Files that arrive after a month is closed therefore never
    change it. Of repeat deliveries only the first counts. A line without a date or without a
    known arrival has only one of the two months and is booked there; with neither, both
    columns are NULL. ``returned`` is positive.
    """
    lines = clean_lines(deduplicated_deliveries(raw, manifest), keep=("source_file",))
    zero = F.lit(0).cast("decimal(18,2)")
    # Added up per file first, so the manifest is joined to a few rows per file.
    per_file = lines.groupBy("source_file", F.col("year_month").alias("sales_month")).agg(
        F.sum(F.when(F.col("quantity") > 0, F.col("amount")).otherwise(zero)).alias("revenue"),
        F.sum(F.when(F.col("is_return"), -F.col("amount")).otherwise(zero)).alias("returned"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    open_from = year_month(F.col("arrived_at") - F.make_dt_interval(F.lit(grace_days)))
    arrivals = manifest.select(F.col("file_name").alias("source_file"), open_from.alias("open_month"))
    # The later of two months; a missing one is passed over.
    booked = per_file.join(arrivals, "source_file", "left").withColumn("booked_month", F.greatest("sales_month", "open_month"))
    return booked.groupBy("booked_month", "sales_month").agg(
        F.coalesce(F.sum("revenue"), zero).cast("double").alias("revenue"),
        F.coalesce(F.sum("returned"), zero).cast("double").alias("returned"),
        F.sum("n_lines").alias("n_lines"),
    )


def write_month_reports(booked: DataFrame, path: str) -> None:
    """Write a :func:`month_end_close` as one CSV report per month of booking.

    Each goes to its own folder ``booked_month=...`` under ``path`` and replaces that month's
    earlier report, so a rerun books nothing twice.
    """
    # One row per pair of months, so one task can write them all.
    report = plain_decimals(booked).coalesce(1).sortWithinPartitions("booked_month", "sales_month")
    writer = report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**CSV_OPTIONS).partitionBy("booked_month").csv(path)
