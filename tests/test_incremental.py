"""Keyed upserts are idempotent and equal a full recomputation; reloads replace a file's rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tillroll import clean_lines, storage
from tillroll.plans import incremental, reports

HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country", "source_file"]
SCHEMA = ", ".join(f"{c} string" for c in HEADER)
# Made-up deliveries: f1 and f2 arrive early, f3 late; f3 revises a month and a customer.
RAW = [
    ("1", "P1", "Mug", "2", "12/1/2023 8:26", "2.50", "1", "UK", "f1"),
    ("1", "P1", "Mug", "2", "12/1/2023 8:26", "2.50", "1", "UK", "f1"),
    ("2", "P2", "lamp", "1", "1/5/2024 9:00", "10.00", "2", "FR", "f2"),
    ("3", "P2", "Lamp", "3", "1/9/2024 9:00", "10.00", "1", "FR", "f3"),
    ("4", None, "Fee", "1", "2/1/2024 9:00", "1.00", None, "FR", "f3"),
    ("5", "P3", None, "-1", "2/2/2024 9:00", "4.00", "3", "ES", "f3"),
]
MANIFEST = [
    ("f1", dt.datetime(2024, 1, 2)),
    ("f2", dt.datetime(2024, 1, 6)),
    ("f3", dt.datetime(2024, 8, 1)),
]


def frames(spark):
    raw = spark.createDataFrame(RAW, SCHEMA)
    manifest = spark.createDataFrame(MANIFEST, "file_name string, arrived_at timestamp_ntz")
    return raw, manifest


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_monthly_revenue_upsert_equals_full_report(spark, tmp_path):
    raw, manifest = frames(spark)
    table = incremental.monthly_revenue_table(spark, str(tmp_path / "m"))
    incremental.build_and_merge(table, raw, manifest, "2024-07-01 00:00:00")
    expected = reports.months_by_revenue(clean_lines(raw))
    assert [tuple(r) for r in incremental.months_from_table(table).collect()] == [tuple(r) for r in expected.collect()]


def test_repeated_merge_changes_nothing(spark, tmp_path):
    raw, manifest = frames(spark)
    table = incremental.customer_spend_table(spark, str(tmp_path / "c"), n_buckets=4)
    lines = clean_lines(raw, keep=("source_file",))
    table.merge(lines)
    once = rows(table.read())
    table.merge(lines)
    assert rows(table.read()) == once
    assert rows(incremental.customers_from_table(table)) == rows(reports.customers_by_spend(clean_lines(raw)))


def test_product_dimension_keeps_smallest_description(spark, tmp_path):
    raw, manifest = frames(spark)
    table = incremental.product_dimension_table(spark, str(tmp_path / "d"), n_buckets=4)
    incremental.build_and_merge(table, raw, manifest, "2024-07-01 00:00:00")
    assert rows(table.read()) == rows(reports.product_dimension(clean_lines(raw)))


def test_reload_replaces_rows_of_a_file(spark, tmp_path):
    raw, manifest = frames(spark)
    path = str(tmp_path / "facts")
    files = manifest.select(F.col("file_name").alias("source_file"))
    incremental.load_files(spark, raw, files, path)
    incremental.load_files(spark, raw, incremental.earliest_files(manifest, 2), path)
    table = incremental.read_fact_table(spark, path)
    assert table.count() == len(RAW)
    assert table.columns[-1] == "source_file"
    assert table.where("source_file = 'f1'").count() == 2


def test_merge_stopped_after_staging_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    raw, manifest = frames(spark)
    path = str(tmp_path / "m")
    table = incremental.monthly_revenue_table(spark, path)
    early = incremental.files_arrived(manifest, before="2024-07-01 00:00:00")
    table.merge(clean_lines(incremental.lines_of_files(raw, early), keep=("source_file",)))
    later = clean_lines(incremental.lines_of_files(raw, early, keep=False), keep=("source_file",))

    def stop(self, pending):
        raise RuntimeError("stopped")  # made up for the test: the job dies after the ready marker

    with monkeypatch.context() as m:
        m.setattr(incremental.KeyedTable, "_apply", stop)
        try:
            table.merge(later)
        except RuntimeError:
            pass
    # A new run (a fresh handle on the same table) first finishes the staged merge.
    again = incremental.monthly_revenue_table(spark, path)
    again.merge(later)
    expected = reports.months_by_revenue(clean_lines(raw))
    assert [tuple(r) for r in incremental.months_from_table(again).collect()] == [tuple(r) for r in expected.collect()]


def test_reload_without_clean_lines_removes_the_old_ones(spark, tmp_path):
    """Made-up deliveries of one file: first with two good lines, then with an unreadable price only."""
    line = lambda price, file="f": ("1", "P", "Mug", "1", "1/1/2024 9:00", price, "1", "UK", file)
    files = spark.createDataFrame([("f",)], "source_file string")
    path = str(tmp_path / "facts")
    incremental.load_files(spark, spark.createDataFrame([line("1"), line("2"), line("3", "g")], SCHEMA), files.union(spark.createDataFrame([("g",)], "source_file string")), path)
    assert incremental.read_fact_table(spark, path).count() == 3
    incremental.load_files(spark, spark.createDataFrame([line("x")], SCHEMA), files, path)
    assert [r.source_file for r in incremental.read_fact_table(spark, path).collect()] == ["g"]


def test_late_lines_revise_the_country_history(spark, tmp_path):
    """Made-up lines; a late file splits a period, and merging it again changes nothing."""
    table = incremental.country_history_table(spark, str(tmp_path / "history"), 4)

    def lines(file, *moves):
        rows = [("1", "P", "Mug", "1", f"1/{day}/2024 9:00", "1", customer, country, file) for customer, day, country in moves]
        return clean_lines(spark.createDataFrame(rows, SCHEMA), keep=("source_file",))

    def periods():
        found = table.read_derived().collect()
        return sorted((r.customer_id, r.valid_from.day, r.country, r.valid_to and r.valid_to.day) for r in found)

    table.merge(lines("f1", ("1", 1, "france "), ("1", 5, "France"), ("1", 9, "Spain"), ("2", 3, "Italy")))
    assert periods() == [("1", 1, "FRANCE", 9), ("1", 9, "SPAIN", None), ("2", 3, "ITALY", None)]
    for _ in range(2):
        table.merge(lines("f2", ("1", 3, "Spain"), ("1", 9, "Norway"), (None, 9, "Norway")))
        assert periods() == [("1", 1, "FRANCE", 3), ("1", 3, "SPAIN", 5), ("1", 5, "FRANCE", 9), ("1", 9, "NORWAY", None), ("2", 3, "ITALY", None)]


def test_files_are_loaded_in_tasks_that_sort_in_memory(spark, tmp_path, monkeypatch):
    """Made-up lines in four stored files; with a low limit each is read, sorted and written by its own task."""
    rows = [(str(i), "P1", "Mug", "1", "2024-01-01 10:00:00", "2.50", "1", "UK", "f1") for i in range(400)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(str(tmp_path / "raw"))
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    monkeypatch.setattr(storage, "SORTED_READ_BYTES", 1 << 14)
    spark.conf.set("spark.sql.files.openCostInBytes", "10k")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        raw = spark.read.parquet(str(tmp_path / "raw"))
        incremental.load_files(spark, raw, raw.select("source_file").limit(1), str(tmp_path / "facts"))
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before["spark.sql.files.maxPartitionBytes"]
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.set("spark.sql.files.openCostInBytes", before["spark.sql.files.openCostInBytes"])
    assert incremental.read_fact_table(spark, str(tmp_path / "facts")).count() == 400
    written = [name for name in os.listdir(tmp_path / "facts" / "source_file=f1") if name.endswith(".parquet")]
    assert len(written) >= 4
