"""The whole job, its guards, the CSV and text sinks, and the summary file."""

import os

import pytest

from tillroll import clean_lines, require_columns
from tillroll.plans import pipeline, reports
from tillroll import sinks

HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
SCHEMA = ", ".join(f"{c} string" for c in HEADER)
# Made-up lines for the tests.
ROWS = [
    ("A1", "P1", 'Mug, "big"', "6", "12/1/2023 8:26", "2.50", "1", "United Kingdom"),
    ("A2", "P2", "  Lamp  ", "2", "2024-01-05 09:00:00", "12345678.90", "2", "France"),
    ("A3", "P3", "Tray", "-1", "1/6/2024 10:00", "4.00", "3", "Spain"),
]


def test_missing_columns_are_named_sorted(spark):
    raw = spark.createDataFrame([("1",) * 6], ", ".join(f"{c} string" for c in HEADER if c not in ("Quantity", "Country")))
    with pytest.raises(ValueError, match="Country, Quantity"):
        clean_lines(raw)


def test_header_names_are_case_sensitive(spark):
    raw = spark.createDataFrame([("1",) * 8], ", ".join(f"{'invoiceno' if c == 'InvoiceNo' else c} string" for c in HEADER))
    with pytest.raises(ValueError, match="InvoiceNo"):
        require_columns(raw)


def test_extra_columns_are_dropped(spark):
    raw = spark.createDataFrame([ROWS[0] + ("web",)], SCHEMA + ", Channel string")
    assert len(clean_lines(raw).columns) == 11


def test_job_fails_and_writes_nothing_without_clean_lines(spark, tmp_path):
    raw = spark.createDataFrame([("A1", "P1", "Mug", "1", "12/1/2023 8:26", "x", "1", "UK")], SCHEMA)
    out = tmp_path / "out"
    with pytest.raises(ValueError):
        pipeline.retail_etl_run(spark, raw, str(out))
    assert not out.exists()


def test_whole_job_writes_every_output_and_reruns_the_same(spark, tmp_path):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    out = tmp_path / "out"
    first = {r.output: r.n_rows for r in pipeline.retail_etl_run(spark, raw, str(out)).collect()}
    assert first["summary"] == 10
    assert first["customers_by_spend"] == 2
    assert set(first) == set(pipeline.REPORT_OUTPUTS) | {"summary"}
    second = {r.output: r.n_rows for r in pipeline.retail_etl_run(spark, raw, str(out)).collect()}
    assert first == second
    revenue = sinks.read_csv_text(spark, str(out / "total_revenue")).collect()
    assert revenue[0].revenue == "24691372.80"
    text = [r.text for r in sinks.read_text_lines(spark, str(out / "summary")).orderBy("line_no").collect()]
    assert text[1] == "=" * 60 and text[2] == "" and len(text) == 13
    assert text[3].startswith("1. ") and text[12].startswith("10. ")


def test_csv_sink_keeps_spaces_quotes_and_plain_decimals(spark, tmp_path):
    lines = clean_lines(spark.createDataFrame(ROWS, SCHEMA))
    report = reports.products_by_revenue(lines)
    got = pipeline.publish_report_csv(spark, report, str(tmp_path / "p"), single_file=True)
    assert got.columns == ["stock_code", "revenue", "description"]
    assert [tuple(r) for r in got.collect()] == [
        ("P2", "24691357.80", "  Lamp  "),
        ("P1", "15.00", 'Mug, "big"'),
    ]
    parts = [f for f in os.listdir(tmp_path / "p") if f.startswith("part-")]
    assert len(parts) == 1
    # Writing again replaces the earlier content.
    pipeline.publish_report_csv(spark, report.limit(1), str(tmp_path / "p"), single_file=True)
    assert sinks.read_csv_text(spark, str(tmp_path / "p")).count() == 1


def test_command_line_runs_the_job_on_a_folder(spark, tmp_path, capsys):
    from filebuild import csv_bytes
    from tillroll.__main__ import main

    folder = tmp_path / "landing" / "b1"
    folder.mkdir(parents=True)
    (folder / "export.csv").write_bytes(csv_bytes(HEADER, [list(r) for r in ROWS]))
    main([str(tmp_path / "landing"), str(tmp_path / "out")])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert printed["summary"] == "10" and printed["customers_by_spend"] == "2"
