"""Ready-made jobs over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``invoice_lines_raw``, ``invoice_files``, ``landing_csv_files``, ``landing_workbooks``,
one Parquet dataset each) and returns the result ``DataFrame`` of one report, named
after it. The reports themselves are documented in :mod:`tillroll.plans` (and
:mod:`tillroll.sources.landing` for the landing files); most wrappers here only read and
clean. The jobs that write (the whole job, the summary text, the published CSV, the
landing batch run, the stored upsert tables) write into a fresh folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning
from tillroll import sinks
from tillroll.plans import analytics, closing, customers, dates, deliveries, incremental, pipeline, products, quality, reports, returns
from tillroll.schema import require_rows
from tillroll.storage import stage, stage_at, work_dir
from tillroll.sources import landing
from tillroll.sources.tables import file_manifest, raw_lines, read_table

HOME = reports.HOME


def clean_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven-column clean fact table."""
    return cleaning.clean_lines(raw_lines(spark, tables_dir))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_invoice_lines(spark, tables_dir)


def raw_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.raw_row_count(raw_lines(spark, tables_dir))


def require_clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean row count, after failing when cleaning leaves no line."""
    lines = require_rows(_lines(spark, tables_dir))
    return reports.clean_row_count(lines)


def preview_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.preview(_lines(spark, tables_dir), 5)


def return_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.return_lines(_lines(spark, tables_dir))


def identified_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.identified_sales(_lines(spark, tables_dir))


def foreign_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.foreign_sales(_lines(spark, tables_dir), HOME)


def invoice_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invoice_count(_lines(spark, tables_dir))


def customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_count(_lines(spark, tables_dir))


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_revenue(_lines(spark, tables_dir))


def products_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.products_by_units(_lines(spark, tables_dir))


def top_product_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_product_by_units(_lines(spark, tables_dir))


def customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customers_by_spend(_lines(spark, tables_dir))


def top_customer_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customer_by_spend(_lines(spark, tables_dir))


def top_foreign_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_foreign_countries(_lines(spark, tables_dir), HOME, 5)


def average_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_ticket(_lines(spark, tables_dir))


def lines_per_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lines_per_invoice(_lines(spark, tables_dir))


def months_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.months_by_revenue(_lines(spark, tables_dir))


def best_month_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_month_by_revenue(_lines(spark, tables_dir))


def return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.return_rate(_lines(spark, tables_dir))


def top_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers_by_country(_lines(spark, tables_dir), 3)


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_dimension(_lines(spark, tables_dir))


def products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.products_by_revenue(_lines(spark, tables_dir))


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_country(_lines(spark, tables_dir))


def revenue_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_country_month(_lines(spark, tables_dir))


def revenue_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_share_by_country(_lines(spark, tables_dir))


def monthly_invoice_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_invoice_count(_lines(spark, tables_dir))


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_active_customers(_lines(spark, tables_dir))


def monthly_average_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_average_ticket(_lines(spark, tables_dir))


def monthly_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_return_rate(_lines(spark, tables_dir))


def net_amount_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.net_amount_by_month(_lines(spark, tables_dir))


def invoice_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invoice_values(_lines(spark, tables_dir))


def invoice_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invoice_line_counts(_lines(spark, tables_dir))


def invoice_value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invoice_value_stats(_lines(spark, tables_dir))


def invoice_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invoice_size_distribution(_lines(spark, tables_dir))


def return_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.return_invoices(_lines(spark, tables_dir))


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.returns_by_product(_lines(spark, tables_dir))


def returns_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.returns_by_country(_lines(spark, tables_dir))


def prefix_vs_return_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.prefix_vs_return_check(_lines(spark, tables_dir))


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_sales_profile(_lines(spark, tables_dir))


def weekday_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_sales_profile(_lines(spark, tables_dir))


def customer_first_last_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_first_last_purchase(_lines(spark, tables_dir))


def customer_count_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_count_by_country(_lines(spark, tables_dir))


def customers_in_several_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customers_in_several_countries(_lines(spark, tables_dir))


def product_description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_description_variants(_lines(spark, tables_dir))


def top_products_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_by_country(_lines(spark, tables_dir), 3)


def top_products_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_by_month(_lines(spark, tables_dir), 3)


def monthly_new_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_new_customers(_lines(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(_lines(spark, tables_dir))


def nonpositive_price_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.nonpositive_price_sales(_lines(spark, tables_dir))


# ---------------------------------------------------------------- data quality


def invoice_date_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invoice_date_parsing(raw_lines(spark, tables_dir))


def quantity_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quantity_parsing(raw_lines(spark, tables_dir))


def price_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.price_parsing(raw_lines(spark, tables_dir))


def customer_id_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_id_normalization(raw_lines(spark, tables_dir))


def rejected_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rejected_price_lines(raw_lines(spark, tables_dir))


def unparsed_date_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unparsed_date_values(raw_lines(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(raw_lines(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_lines(raw_lines(spark, tables_dir))


# ---------------------------------------------------------------- deliveries


def deduplicated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.deduplicated_deliveries(raw_lines(spark, tables_dir), file_manifest(spark, tables_dir))


def late_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.late_lines_by_file(raw_lines(spark, tables_dir), file_manifest(spark, tables_dir))


def file_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.file_delivery_report(raw_lines(spark, tables_dir), file_manifest(spark, tables_dir))


# ---------------------------------------------------------------- landing folders


def _landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "landing_csv_files"), read_table(spark, tables_dir, "landing_workbooks")


def validate_landing_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.validate_landing_headers(*_landing(spark, tables_dir))


def read_landing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.read_landing_csv(_landing(spark, tables_dir)[0])


def read_landing_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.read_landing_workbooks(_landing(spark, tables_dir)[1])


def landing_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landing_column_types(_landing(spark, tables_dir)[0])


def ingest_preferred_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.ingest_preferred_source(*_landing(spark, tables_dir))


# ---------------------------------------------------------------- whole job and outputs


def _balanced_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_lines(cleaning.balance_small_input(raw_lines(spark, tables_dir)))


def answer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.answer_summary(_balanced_lines(spark, tables_dir), HOME)


def answer_summary_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the text summary to a fresh folder and returns its lines."""
    summary = pipeline.answer_summary(_balanced_lines(spark, tables_dir), HOME)
    return pipeline.write_summary(summary, work_dir(spark, "answer_summary_text"))


def retail_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the whole job into a fresh output folder and returns the rows written per output."""
    return pipeline.retail_etl_run(spark, raw_lines(spark, tables_dir), work_dir(spark, "retail_etl_run"), HOME)


def publish_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes products_by_revenue as one CSV file and returns its records read back as text."""
    report = reports.products_by_revenue(_lines(spark, tables_dir))
    return pipeline.publish_report_csv(spark, report, work_dir(spark, "publish_report_csv"), single_file=True)


def landing_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job per landing folder into a fresh output folder and returns each folder's outcome."""
    csv_files, workbooks = _landing(spark, tables_dir)
    return pipeline.landing_batch_run(spark, csv_files, workbooks, work_dir(spark, "landing_batch_run"), HOME)


def landing_full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the whole job over all landing folders into a fresh output folder."""
    return pipeline.landing_full_run(spark, *_landing(spark, tables_dir), work_dir(spark, "landing_full_run"), HOME)


def complete_deliveries_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the whole job over whole deliveries into a fresh output folder and returns what was loaded."""
    tables = raw_lines(spark, tables_dir), file_manifest(spark, tables_dir), read_table(spark, tables_dir, "file_controls")
    return pipeline.complete_deliveries_run(spark, *tables, work_dir(spark, "complete_deliveries_run"), HOME)


def month_end_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one report per month of booking into a fresh folder and returns all their rows."""
    booked = stage(closing.month_end_close(raw_lines(spark, tables_dir), file_manifest(spark, tables_dir)), "month_end_close")
    closing.write_month_reports(booked, work_dir(spark, "month_reports"))
    return booked


def landing_export_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.landing_export_differences(*_landing(spark, tables_dir))


# ---------------------------------------------------------------- products, returns and repairs


def repaired_invoice_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dates.repaired_invoice_dates(raw_lines(spark, tables_dir))


def returns_matched_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.returns_matched_to_sales(_lines(spark, tables_dir))


def mispriced_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.mispriced_lines(_lines(spark, tables_dir))


def product_stock_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_stock_classes(_lines(spark, tables_dir))


def revenue_change_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.revenue_change_causes(_lines(spark, tables_dir))


def product_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the mapping of delivered codes to product codes, and returns the catalogue built with it."""
    lines = _lines(spark, tables_dir)
    codes = stage_at(products.product_codes(lines), f"{work_dir(spark, 'product_master')}/codes")
    return products.product_master(lines, codes)


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compares sent with arrived lines per file, and writes the list of files to request again."""
    controls = read_table(spark, tables_dir, "file_controls")
    found = deliveries.delivery_reconciliation(raw_lines(spark, tables_dir), file_manifest(spark, tables_dir), controls)
    found = stage(found, "delivery_reconciliation")
    sinks.write_csv(deliveries.files_to_request(found), f"{work_dir(spark, 'files_to_request')}/csv", single_file=True)
    return found


# ---------------------------------------------------------------- analytics


def customer_rank_within_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_rank_within_country(_lines(spark, tables_dir))


def approx_customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_customer_count(_lines(spark, tables_dir))


def approx_invoice_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_invoice_count(_lines(spark, tables_dir))


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_monthly_customers(_lines(spark, tables_dir))


def approx_invoice_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_invoice_value_quantiles(_lines(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_top_products(_lines(spark, tables_dir))


def invoice_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.invoice_value_quantiles(_lines(spark, tables_dir))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_rfm(_lines(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_segments(_lines(spark, tables_dir))


def product_pairs_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.product_pairs_support(_lines(spark, tables_dir))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_revenue_forecast(_lines(spark, tables_dir))


def customer_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_recommendations(_lines(spark, tables_dir))


def customer_repurchase_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the model and its quality in a fresh folder and returns each customer's score."""
    return customers.customer_repurchase(_lines(spark, tables_dir), work_dir(spark, "customer_repurchase_model"))


# ---------------------------------------------------------------- incremental tables

# Files that arrived before this moment form the initial load of the merge jobs.
MERGE_CUTOFF = "2024-07-01 00:00:00"


def merge_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the stored monthly revenue from early files, merges the rest (twice), returns the table."""
    table = incremental.monthly_revenue_table(spark, work_dir(spark, "merge_monthly_revenue"))
    incremental.build_and_merge(table, raw_lines(spark, tables_dir), file_manifest(spark, tables_dir), MERGE_CUTOFF)
    return incremental.months_from_table(table)


def merge_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the stored customer spend from early files, merges the rest (twice), returns the table."""
    table = incremental.customer_spend_table(spark, work_dir(spark, "merge_customer_spend"))
    incremental.build_and_merge(table, raw_lines(spark, tables_dir), file_manifest(spark, tables_dir), MERGE_CUTOFF)
    return incremental.customers_from_table(table)


def merge_product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the stored product dimension from early files, merges the rest, returns the table."""
    table = incremental.product_dimension_table(spark, work_dir(spark, "merge_product_dimension"))
    incremental.build_and_merge(table, raw_lines(spark, tables_dir), file_manifest(spark, tables_dir), MERGE_CUTOFF)
    return table.read()


def merge_customer_country_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the stored country history from early files, merges the rest (twice), returns the periods."""
    table = incremental.country_history_table(spark, work_dir(spark, "merge_customer_country_history"))
    incremental.build_and_merge(table, raw_lines(spark, tables_dir), file_manifest(spark, tables_dir), MERGE_CUTOFF)
    return table.read_derived().select("customer_id", "country", "valid_from", "valid_to")


def reload_files_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every manifest file, reloads the five earliest, and returns the fact table."""
    raw = raw_lines(spark, tables_dir)
    manifest = file_manifest(spark, tables_dir)
    path = work_dir(spark, "reload_files_idempotent")
    incremental.load_files(spark, raw, manifest.select(manifest["file_name"].alias("source_file")), path)
    incremental.load_files(spark, raw, incremental.earliest_files(manifest, 5), path)
    return incremental.read_fact_table(spark, path)
