"""Views that tie raw invoice lines to the manifest of delivered files.

The raw lines are first aggregated per ``source_file`` (a partial aggregation inside
each task, so only one small row per file and task crosses the shuffle) and only then
joined to the manifest, which has one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount, money_sum
from tillroll.functions.parsing import parse_invoice_ts, parse_price, parse_quantity
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.joins import join_checked
from tillroll.plans.quality import RAW_COLUMNS
from tillroll.schema import CLEAN_COLUMNS
from tillroll.sources.landing import folder_of, read_landing_csv, read_landing_workbooks, validate_csv_headers, validate_workbook_headers
from tillroll.storage import stage

def base_file_name(file_name) -> F.Column:
    """File name with a final '_resend' before '.csv' removed."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(c, r"_resend(\.csv)\z", "$1")


def superseded_files(manifest: DataFrame) -> DataFrame:
    """Manifest files that repeat an earlier delivery of the same base name.

    Per base name the file with the earliest ``arrived_at`` (then smallest name) is kept;
    the others are returned. Only repeated deliveries appear, so this is a short list.
    """
    w = Window.partitionBy("base_name").orderBy(
        F.col("arrived_at").asc_nulls_last(), F.col("file_name").asc_nulls_last()
    )
    ranked = manifest.select("file_name", base_file_name("file_name").alias("base_name"), "arrived_at")
    return ranked.withColumn("n", F.row_number().over(w)).where(F.col("n") > 1).select(
        F.col("file_name").alias("source_file")
    )


def deduplicated_deliveries(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Raw lines without the repeat deliveries of a file; the first delivery is kept.

    Rows of files missing from the manifest are kept. The superseded files form a short
    list; it is broadcast after its size is checked, so the raw lines are never shuffled
    by file (one file may hold much of the data).
    """
    dropped = superseded_files(manifest)
    return join_checked(raw, dropped, on="source_file", how="left_anti").select(*RAW_COLUMNS)


def _line_facts(raw: DataFrame) -> DataFrame:
    ts = parse_invoice_ts(F.col("InvoiceDate"))
    return raw.select("source_file", ts.alias("ts"), parse_price("UnitPrice").isNotNull().alias("kept"))


def late_lines_by_file(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per manifest file: its lines, how many are dated, and how many fall before or after its period.

    Lines are first counted per file and timestamp (the lines of one invoice share it),
    so the join with the manifest sees far fewer rows than the raw table holds.
    """
    per_ts = _line_facts(raw).groupBy("source_file", "ts").agg(F.count(F.lit(1)).alias("n"))
    periods = manifest.select(F.col("file_name").alias("source_file"), "period_start", "period_end")
    n = F.col("n")
    per_file = (
        join_checked(per_ts, periods, on="source_file", how="inner")
        .groupBy("source_file")
        .agg(
            F.sum(n).alias("n_lines"),
            F.sum(F.when(F.col("ts").isNotNull(), n)).alias("n_dated"),
            F.sum(F.when(F.col("ts") < F.col("period_start"), n)).alias("n_before"),
            F.sum(F.when(F.col("ts") >= F.col("period_end"), n)).alias("n_after"),
        )
    )
    out = manifest.select("file_name").join(
        per_file.withColumnRenamed("source_file", "file_name"), on="file_name", how="left"
    )
    return out.select(
        "file_name",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("n_lines", "n_dated", "n_before", "n_after")
        ],
    )


def file_delivery_report(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per manifest file: hours from the end of its period to arrival, lateness, and lines kept by cleaning."""
    per_file = _line_facts(raw).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("kept").alias("n_clean"),
    )
    delay_us = F.expr("timestampdiff(MICROSECOND, period_end, arrived_at)")
    files = manifest.select(
        "file_name", "source_system", (delay_us / F.lit(3_600_000_000.0)).alias("delay_hours")
    )
    out = files.join(per_file.withColumnRenamed("source_file", "file_name"), on="file_name", how="left")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    n_clean = F.coalesce(F.col("n_clean"), F.lit(0)).cast("bigint")
    return out.select(
        "file_name",
        "source_system",
        "delay_hours",
        (F.col("delay_hours") > 48).alias("late"),
        n_lines.alias("n_lines"),
        n_clean.alias("n_clean"),
        (n_lines - n_clean).alias("n_dropped"),
    )


def delivery_reconciliation(raw: DataFrame, manifest: DataFrame, controls: DataFrame) -> DataFrame:
    """What senders say they sent against what arrived, for every file name that anyone knows.

    ``status`` is 'not delivered', 'unannounced' (the sender kept no record), 'incomplete', 'surplus'
    or 'complete'. All delivered lines count, repeated and unreadable ones too.
    """
    arrived = raw.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("n_lines"))
    listed = manifest.select("file_name", F.lit(True).alias("listed"))
    files = controls.select("file_name", "lines_sent").join(listed, "file_name", "full").join(arrived, "file_name", "full")
    counted = files.withColumn("n_lines", F.coalesce("n_lines", F.lit(0)))
    missing = F.col("lines_sent") - F.col("n_lines")
    status = (
        F.when(F.col("listed").isNull() & (F.col("n_lines") == 0), "not delivered")
        .when(F.col("lines_sent").isNull(), "unannounced")
        .when(missing > 0, "incomplete")
        .when(missing < 0, "surplus")
        .otherwise("complete")
    )
    return counted.select("file_name", "lines_sent", "n_lines", missing.alias("lines_missing"), status.alias("status"))


def files_to_request(reconciliation: DataFrame) -> DataFrame:
    """Files of a :func:`delivery_reconciliation` to ask the sender for again, by name."""
    wanted = reconciliation.where(F.col("status").isin("not delivered", "incomplete"))
    return wanted.select("file_name", "status", "lines_missing").orderBy("file_name")


def whole_files(raw: DataFrame, manifest: DataFrame, controls: DataFrame) -> DataFrame:
    """Every file that is listed or has lines: whether it is listed and whole, and what it would add.

    A file is whole unless its sender recorded another number of lines than arrived, repeated
    and unreadable lines included. ``n_clean_rows`` and ``revenue`` are those of the file alone.
    One pass over the lines gives all figures.
    """
    quantity, price = parse_quantity("Quantity"), parse_price("UnitPrice")
    arrived = raw.select(F.col("source_file").alias("file_name"), quantity.alias("quantity"), price.alias("price")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("price").alias("n_clean_rows"),
        money_sum(F.when(F.col("quantity") > 0, line_amount("quantity", "price"))).alias("revenue"),
    )
    listed = manifest.select("file_name", "arrived_at", F.lit(True).alias("listed"))
    files = listed.join(arrived, "file_name", "full").join(controls.select("file_name", "lines_sent"), "file_name", "left")
    n_lines = F.coalesce("n_lines", F.lit(0))
    return files.select(
        "file_name",
        "arrived_at",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce(F.col("lines_sent") == n_lines, F.lit(True)).alias("whole"),
        F.coalesce("n_clean_rows", F.lit(0)).alias("n_clean_rows"),
        "revenue",
    )


def chosen_deliveries(files: DataFrame) -> DataFrame:
    """Per delivery the first of its :func:`whole_files` to arrive, ties to the smallest name.

    Files with one base name are one delivery. Without a whole file ``loaded_file`` and
    ``revenue`` are NULL and ``n_clean_rows`` is 0.
    """
    # NULL sorts first in a struct, so a file without a time of arrival is marked to come last.
    place = F.struct(F.col("arrived_at").isNull(), "arrived_at", "file_name")
    first = F.min_by(F.struct("file_name", "n_clean_rows", "revenue"), F.when(F.col("whole"), place))
    found = files.where("listed").groupBy(base_file_name("file_name").alias("delivery")).agg(F.count(F.lit(1)).alias("n_files"), first.alias("first"))
    return found.select(
        "delivery",
        "n_files",
        F.col("first.file_name").alias("loaded_file"),
        F.coalesce("first.n_clean_rows", F.lit(0)).alias("n_clean_rows"),
        "first.revenue",
    )


def landing_export_differences(csv_files: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Lines that a folder's workbook adds, drops or changes against the folder's CSV export.

    Lines are compared after cleaning, so numbers and dates written in another way are equal. A
    line that occurs more often in one file is a difference too; a changed line gives its old
    and its new form. Folders without both files, or where one lacks a required column, give no
    rows.
    """
    checks = validate_csv_headers(csv_files).withColumn("kind", F.lit("csv")).unionByName(
        validate_workbook_headers(workbooks).withColumn("kind", F.lit("xlsx"))
    )
    folders = checks.groupBy(folder_of("path").alias("batch")).agg(F.bool_and("valid").alias("valid"), F.count_distinct("kind").alias("kinds"))
    # Stored, since both kinds of files are picked by it.
    comparable = stage(folders.where("valid and kinds = 2").select("batch"), "comparable-folders")

    def lines_of(files: DataFrame, read, in_workbook: bool) -> DataFrame:
        picked = files.join(comparable, folder_of(files["path"]) == comparable["batch"], "left_semi")
        lines = clean_lines(read(picked).withColumn("batch", folder_of("path")), keep=("batch",))
        return lines.withColumn("in_workbook", F.lit(in_workbook))

    both = lines_of(csv_files, read_landing_csv, False).unionByName(lines_of(workbooks, read_landing_workbooks, True))
    counted = both.groupBy("batch", *CLEAN_COLUMNS[:8]).agg(
        F.count_if(~F.col("in_workbook")).alias("n_csv"), F.count_if("in_workbook").alias("n_workbook")
    )
    return counted.where("n_csv != n_workbook")
