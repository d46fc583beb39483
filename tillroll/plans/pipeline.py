"""The whole batch job and its summary: read, validate, clean once, answer, write.

``retail_etl_run`` stages the clean table once as Parquet under the session's shared
checkpoint folder, so every report reads only the columns it needs from one durable
copy (an executor lost mid-run costs a task retry, not a recomputation from the raw
files). Each result is written as its own CSV folder, replacing earlier content, once all
are computed; a rerun after a stop part-way leaves the same outputs.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll import sinks
from tillroll.operators.cleaning import balance_small_input, clean_lines
from tillroll.operators.ranking import top_k
from tillroll.operators.joins import join_checked
from tillroll.plans import reports
from tillroll.plans.deliveries import chosen_deliveries, whole_files
from tillroll.schema import REQUIRED_COLUMNS, require_columns, require_rows
from tillroll.sources.landing import (
    chosen_files,
    folder_of,
    ingest_preferred_source,
    read_lines,
    validate_landing_headers,
)
from tillroll.storage import remove_own, stage, stage_at, work_dir

HOME = reports.HOME

# Short wordings of the ten headline questions, in question order.
QUESTION_LABELS = (
    "Number of invoices",
    "Number of known customers",
    "Gross sales revenue",
    "Best-selling product by units",
    "Customer with the highest sales revenue",
    "Top foreign countries by sales revenue",
    "Mean sales value per invoice",
    "Product lines per invoice (min, max, mean)",
    "Month with the highest sales revenue",
    "Share of invoices with a return",
)
SUMMARY_TITLE = "Invoice line summary"

# The report folders the whole job writes, in order.
REPORT_OUTPUTS = (
    "invoice_count",
    "customer_count",
    "total_revenue",
    "products_by_units",
    "customers_by_spend",
    "top_foreign_countries",
    "average_ticket",
    "lines_per_invoice",
    "months_by_revenue",
    "return_rate",
    "top_customers_by_country",
    "products_by_revenue",
)


def _money(c) -> F.Column:
    """Two-decimal text of a money value, 'NULL' when missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("decimal(38,2)").cast("string"), F.lit("NULL"))


def _count(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("bigint").cast("string"), F.lit("NULL"))


def _text(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("NULL"))


def _answer(q: int, df: DataFrame, value: F.Column) -> DataFrame:
    return df.select(F.lit(q).alias("question"), F.lit(QUESTION_LABELS[q - 1]).alias("label"), value.alias("value"))


def _winner(q: int, report: DataFrame, measure: str, keys: list[str], value: F.Column) -> DataFrame:
    """Answer from the first row of a ranking, or 'NULL' when the ranking is empty."""
    top = top_k(report, measure, keys, 1).select(value.alias("v"))
    # Aggregating the (at most one) row gives exactly one row, NULL when there is none.
    return _answer(q, top.agg(F.first("v").alias("v")), F.coalesce(F.col("v"), F.lit("NULL")))


def summarise(found: Mapping[str, DataFrame]) -> DataFrame:
    """The ten headline answers as (question, label, value) text rows, read from finished reports.

    ``found`` maps the names of the reports to their results; see :func:`report_frames`.
    """
    # At most five rows, put in the order of their ranking.
    place = F.struct(F.col("revenue").isNull().alias("last"), (-F.col("revenue")).alias("order"), "country")
    countries = found["top_foreign_countries"].agg(F.array_sort(F.collect_list(place))["country"].alias("v"))
    revenue = lambda name: F.concat(_text(name), F.lit(" ("), _money("revenue"), F.lit(")"))
    share = F.concat(_money("return_pct"), F.lit("% ("), _count("n_return_invoices"), F.lit(" of "), _count("n_invoices"), F.lit(")"))
    parts = [
        _answer(1, found["invoice_count"], _count("n_invoices")),
        _answer(2, found["customer_count"], _count("n_customers")),
        _answer(3, found["total_revenue"], _money("revenue")),
        _winner(4, found["products_by_units"], "units", ["stock_code", "description"],
                F.concat(_text("description"), F.lit(" ("), _count("units"), F.lit(")"))),
        _winner(5, found["customers_by_spend"], "revenue", ["customer_id"], revenue("customer_id")),
        _answer(6, countries, F.array_join("v", ", ")),
        _answer(7, found["average_ticket"], _money("avg_ticket")),
        _answer(8, found["lines_per_invoice"], F.concat_ws(", ", _count("min_lines"), _count("max_lines"), _money("avg_lines"))),
        _winner(9, found["months_by_revenue"], "revenue", ["year_month"], revenue("year_month")),
        _answer(10, found["return_rate"], share),
    ]
    return reduce(DataFrame.unionByName, parts).select(F.col("question").cast("int"), "label", "value")


def answer_summary(lines: DataFrame, home: str = HOME) -> DataFrame:
    """The ten headline answers over a clean table, without writing any report.

    The columns that the answers need are stored once, so lines are typed once and each answer
    then reads two or three columns.
    """
    unused = ("invoice_ts", "unit_price")
    return summarise(report_frames(stage(lines.drop(*unused), "answer_summary"), home))


def summary_lines(summary: DataFrame) -> DataFrame:
    """The text summary as (line_no, text): title, a rule, a blank line, then one line per answer."""
    spark = summary.sparkSession
    head = spark.createDataFrame(
        [(1, SUMMARY_TITLE), (2, "=" * 60), (3, "")], "line_no int, text string"
    )
    body = summary.select(
        (F.col("question") + F.lit(3)).cast("int").alias("line_no"),
        F.concat(F.col("question").cast("string"), F.lit(". "), F.col("label"), F.lit(": "), F.col("value")).alias("text"),
    )
    return head.unionByName(body)


def write_summary(summary: DataFrame, path: str) -> DataFrame:
    """Write the text summary as one UTF-8 file under ``path`` and return its lines read back."""
    spark = summary.sparkSession
    sinks.write_text_lines(spark, summary_lines(summary), path)
    return sinks.read_text_lines(spark, path)


def report_frames(lines: DataFrame, home: str = HOME) -> dict[str, DataFrame]:
    """The twelve written reports over a clean table, by output folder name."""
    return {
        "invoice_count": reports.invoice_count(lines),
        "customer_count": reports.customer_count(lines),
        "total_revenue": reports.total_revenue(lines),
        "products_by_units": reports.products_by_units(lines),
        "customers_by_spend": reports.customers_by_spend(lines),
        "top_foreign_countries": reports.top_foreign_countries(lines, home, 5),
        "average_ticket": reports.average_ticket(lines),
        "lines_per_invoice": reports.lines_per_invoice(lines),
        "months_by_revenue": reports.months_by_revenue(lines),
        "return_rate": reports.return_rate(lines),
        "top_customers_by_country": reports.top_customers_by_country(lines, 3),
        "products_by_revenue": reports.products_by_revenue(lines),
    }


def retail_etl_run(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    home: str = HOME,
    single_file: bool = False,
    parallel_jobs: int = 4,
) -> DataFrame:
    """Run the whole job over raw text lines and write every result under ``out_dir``.

    Fails before writing anything when a required column is missing or cleaning leaves
    no line. Returns (output, n_rows): rows written per CSV folder (header excluded) and
    the summary's ten answer lines.
    """
    require_columns(raw, REQUIRED_COLUMNS)
    written, _ = publish(spark, clean_lines(balance_small_input(raw)), out_dir, home, single_file, parallel_jobs)
    return spark.createDataFrame(list(written.items()), "output string, n_rows bigint")


def publish(
    spark: SparkSession, lines: DataFrame, out_dir: str, home: str = HOME, single_file: bool = False, parallel_jobs: int = 4
) -> tuple[dict[str, int], list[Row]]:
    """Write the twelve reports and the summary over clean ``lines``; all of them or none.

    Every answer is computed once and kept by Spark until it is written. Nothing is written
    before all are complete, so a job that fails leaves earlier outputs as they were. Returns
    the rows written per output and the rows of the summary.
    """
    out = out_dir.rstrip("/")
    staged_path = work_dir(spark, "clean_lines")
    frames: dict[str, DataFrame] = {}
    try:
        frames = {name: df.persist() for name, df in report_frames(require_rows(stage_at(lines, staged_path)), home).items()}
        # The reports are independent Spark jobs over the staged table; submitting them from
        # a few threads lets the scheduler overlap small jobs instead of running them back to back.
        with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
            written = dict(zip(frames, pool.map(DataFrame.count, frames.values()), strict=True))
            answers = summarise(frames).collect()
            writes = [pool.submit(sinks.write_csv, df, f"{out}/{name}", single_file) for name, df in frames.items()]
            summary = spark.createDataFrame(answers, "question int, label string, value string")
            writes.append(pool.submit(sinks.write_text_lines, spark, summary_lines(summary), f"{out}/summary"))
            for w in writes:
                w.result()
    finally:
        for df in frames.values():
            df.unpersist()
        # The staged table was made by this run and is no longer needed.
        remove_own(spark, staged_path)
    return {**written, "summary": len(answers)}, answers


def landing_full_run(
    spark: SparkSession, csv_files: DataFrame, workbooks: DataFrame, out_dir: str, home: str = HOME, strict: bool = False
) -> DataFrame:
    """Run the whole job over all landing folders as one data set.

    The header of every chosen file (a folder's workbook, else its CSV) is checked before lines
    are read. Files that lack a column add no lines and are listed in the result; with
    ``strict`` they stop the job with a ``ValueError`` naming them. The job also fails when no
    clean line is left, and a failed job writes nothing. Returns (kind, name, value): the ten
    answers by question number, and the missing columns of each rejected file by path.
    """
    chosen_books, chosen_csv = chosen_files(csv_files, workbooks)
    checks = stage(validate_landing_headers(chosen_csv, chosen_books), "header-checks")
    rejected = checks.where(~F.col("valid"))
    if strict:
        named = [f"{r.path} lacks {r.missing}" for r in rejected.orderBy("path").limit(20).collect()]
        if named:
            raise ValueError("files with missing columns: " + "; ".join(named))
    _, answers = publish(spark, clean_lines(ingest_preferred_source(csv_files, workbooks)), out_dir, home)
    found = spark.createDataFrame([("answer", str(r.question), r.value) for r in answers], "kind string, name string, value string")
    return found.unionAll(rejected.select(F.lit("rejected"), "path", "missing"))


def complete_deliveries_run(
    spark: SparkSession, raw: DataFrame, manifest: DataFrame, controls: DataFrame, out_dir: str, home: str = HOME
) -> DataFrame:
    """Run the whole job over deliveries that arrived whole; return what was loaded of each.

    Of each delivery the first whole file is loaded. Raw lines of files that are not listed or
    not whole go to the Parquet table ``quarantine`` under ``out_dir``, with the reason. Whole
    repeats of a loaded file are in neither. Fails and writes nothing when no clean line is
    loaded. A rerun replaces all outputs.
    """
    files = stage(whole_files(raw, manifest, controls), "delivered-files")
    deliveries = stage(chosen_deliveries(files), "deliveries")
    loaded = deliveries.where("loaded_file is not null").select(F.col("loaded_file").alias("source_file"))
    publish(spark, clean_lines(join_checked(raw, loaded, "source_file", "left_semi")), out_dir, home)
    reason = F.when(~F.col("listed"), "not listed").otherwise("not whole")
    held = files.where("not (listed and whole)").select(F.col("file_name").alias("source_file"), reason.alias("reason"))
    join_checked(raw, held, "source_file").write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/quarantine")
    return deliveries


def run_pipeline(
    spark: SparkSession,
    source: str,
    out_dir: str,
    encoding: str = "UTF-8",
    home: str = HOME,
    single_file: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read invoice line exports under ``source`` (workbooks preferred per folder, else
    CSV in ``encoding``), then run :func:`retail_etl_run` into ``out_dir``.

    Without ``multi_line`` large CSV files are split across tasks; use it where no field holds
    a line break.
    """
    return retail_etl_run(spark, read_lines(spark, source, encoding, multi_line), out_dir, home, single_file)


def publish_report_csv(
    spark: SparkSession, report: DataFrame, path: str, single_file: bool = True
) -> DataFrame:
    """Write a report as a CSV folder and return its records read back as text."""
    sinks.write_csv(report, path, single_file=single_file)
    return sinks.read_csv_text(spark, path)


def landing_batch_run(
    spark: SparkSession, csv_files: DataFrame, workbooks: DataFrame, out_dir: str, home: str = HOME
) -> DataFrame:
    """Run the job once per landing folder, every folder independently, in one Spark job.

    Each folder's chosen file (its workbook, else its CSV) is validated; a folder whose
    file lacks a required column gets status 'missing columns', one whose lines all fail
    cleaning 'no rows', the others 'ok' with their clean line count, invoice count and
    revenue. A failing folder never stops the others, since each outcome is a row of one
    grouped computation rather than an exception. Each folder's clean lines and result
    row are written under its own ``batch=`` folder of ``out_dir`` with dynamic partition
    overwrite, so rerunning a folder replaces only that folder's output.
    """
    wb, csv_only = chosen_files(csv_files, workbooks)
    checks = validate_landing_headers(csv_only, wb)
    per_folder = checks.groupBy(folder_of("path").alias("batch")).agg(F.bool_and("valid").alias("valid"))

    lines = clean_lines(ingest_preferred_source(csv_files, workbooks), keep=("batch",))
    out = out_dir.rstrip("/")
    staged = stage(lines, "landing_batch_lines")
    # A folder without clean lines gets one empty row, so that lines of an earlier run are replaced.
    silent = per_folder.select("batch").join(staged.select("batch").distinct(), "batch", "left_anti")
    (
        staged.unionByName(silent, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(f"{out}/clean_lines")
    )
    figures = staged.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_clean_rows"),
        reports.distinct_with_null("invoice_no").alias("n_invoices"),
        F.sum(F.when(F.col("quantity") > 0, F.col("amount"))).cast("double").alias("revenue"),
    )
    joined = per_folder.join(figures, on="batch", how="left")
    status = (
        F.when(~F.col("valid"), F.lit("missing columns"))
        .when(F.coalesce(F.col("n_clean_rows"), F.lit(0)) == 0, F.lit("no rows"))
        .otherwise(F.lit("ok"))
    )
    ok = status == F.lit("ok")
    result = joined.select(
        "batch",
        status.alias("status"),
        F.when(ok, F.col("n_clean_rows")).cast("bigint").alias("n_clean_rows"),
        F.when(ok, F.col("n_invoices")).cast("bigint").alias("n_invoices"),
        F.when(ok, F.col("revenue")).alias("revenue"),
    )
    (
        result.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(f"{out}/results")
    )
    return (
        spark.read.schema(result.schema)
        .parquet(f"{out}/results")
        .select("batch", "status", "n_clean_rows", "n_invoices", "revenue")
    )
