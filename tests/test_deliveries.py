"""Jobs over deliveries: whole files only, months that stay closed, and workbooks against their CSV exports.

All lines are made up for the tests.
"""

import datetime as dt

import pytest

from filebuild import csv_bytes, xlsx_bytes
from tillroll import sinks
from tillroll.plans import closing, deliveries, pipeline
from tillroll.schema import REQUIRED_COLUMNS

RAW = ", ".join(f"{c} string" for c in (*REQUIRED_COLUMNS, "source_file"))


def raw_lines(spark, rows):
    """Raw lines from (file, quantity, date, price)."""
    return spark.createDataFrame([("A1", "P1", "Mug", q, day, price, "1", "France", file) for file, q, day, price in rows], RAW)


def manifest(spark, arrivals):
    rows = [(name, dt.datetime.fromisoformat(at) if at else None) for name, at in arrivals.items()]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp_ntz")


def test_first_whole_file_of_each_delivery_is_loaded(spark, tmp_path):
    day = "2024-01-05 09:00:00"
    raw = raw_lines(
        spark,
        [("a.csv", "1", day, "2"), ("a_resend.csv", "1", day, "2"), ("a_resend.csv", "3", day, "2"), ("a_resend.csv", "-1", day, "x")]
        + [("b.csv", "1", day, "5"), ("b_resend.csv", "1", day, "5"), ("c.csv", "1", day, "7"), ("unlisted.csv", "1", day, "9")],
    )
    # b.csv has no time of arrival, so its repeat counts as the first.
    files = manifest(spark, {"a.csv": "2024-01-06", "a_resend.csv": "2024-01-07", "b.csv": None, "b_resend.csv": "2024-01-09", "c.csv": "2024-01-06", "d.csv": "2024-01-06"})
    controls = spark.createDataFrame([("a.csv", 3), ("a_resend.csv", 3), ("c.csv", 0), ("never.csv", 4)], "file_name string, lines_sent long")
    out = str(tmp_path / "out")
    expected = {("a.csv", 2, "a_resend.csv", 2, 8.0), ("b.csv", 2, "b_resend.csv", 1, 5.0), ("c.csv", 1, None, 0, None), ("d.csv", 1, "d.csv", 0, None)}
    for _ in range(2):
        assert {tuple(r) for r in pipeline.complete_deliveries_run(spark, raw, files, controls, out).collect()} == expected
        held = spark.read.parquet(f"{out}/quarantine").select("source_file", "UnitPrice", "reason").collect()
        assert sorted(map(tuple, held)) == [("a.csv", "2", "not whole"), ("c.csv", "7", "not whole"), ("unlisted.csv", "9", "not listed")]
        assert sinks.read_csv_text(spark, f"{out}/total_revenue").first().revenue == "13.00"


def test_nothing_is_written_without_a_whole_delivery(spark, tmp_path):
    raw = raw_lines(spark, [("a.csv", "1", "2024-01-05 09:00:00", "2")])
    controls = spark.createDataFrame([("a.csv", 2)], "file_name string, lines_sent long")
    with pytest.raises(ValueError):
        pipeline.complete_deliveries_run(spark, raw, manifest(spark, {"a.csv": "2024-01-06"}), controls, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_late_lines_are_booked_in_the_earliest_open_month(spark, tmp_path):
    january, february = "2024-01-31 09:00:00", "2024-02-01 09:00:00"
    rows = [("on-time.csv", "2", january, "1.5"), ("on-time.csv", "-1", january, "1.5"), ("on-time.csv", "1", february, "4")]
    late = [("late.csv", "1", january, "10"), ("late.csv", "1", "?", "20"), ("other.csv", "1", "?", "30"), ("on-time_resend.csv", "1", january, "99")]
    arrivals = {"on-time.csv": "2024-02-10 23:59:59", "late.csv": "2024-02-11 00:00:00", "on-time_resend.csv": "2024-03-20"}
    in_time = {("2024-01", "2024-01", 3.0, 1.5, 2), ("2024-02", "2024-02", 4.0, 0.0, 1)}
    corrections = {("2024-02", "2024-01", 10.0, 0.0, 1), ("2024-02", None, 20.0, 0.0, 1), (None, None, 30.0, 0.0, 1)}
    out = str(tmp_path)
    first = closing.month_end_close(raw_lines(spark, rows), manifest(spark, {"on-time.csv": arrivals["on-time.csv"]}))
    assert {tuple(r) for r in first.collect()} == in_time
    closing.write_month_reports(first, out)

    def january_report():
        return [tuple(r) for r in sinks.read_csv_text(spark, f"{out}/booked_month=2024-01").collect()]

    before = january_report()
    second = closing.month_end_close(raw_lines(spark, rows + late), manifest(spark, arrivals))
    assert {tuple(r) for r in second.collect()} == in_time | corrections
    for _ in range(2):
        closing.write_month_reports(second, out)
        assert january_report() == before == [("2024-01", "3.00", "1.50", "2")]
        assert sinks.read_csv_text(spark, out).count() == 5


def test_workbook_lines_that_differ_from_the_csv_export(spark):
    header = list(REQUIRED_COLUMNS)
    same = ["1", "P1", "Mug", "2", "1/5/2024 9:00", "18.0", "42.0", "France"]
    as_in_csv = [same, ["1", "P2", "Jug", "1", "x", "1", None, "France"], ["1", "P3", "Tray", "1", "x", "1", None, "France"]]
    in_workbook = [["1", "P1", "Mug", "2", "2024-01-05 09:00:00", "18", "42", "France"], ["1", "P2", "Jug", "4", "x", "1", None, "France"]]
    in_workbook += [["1", "P3", "Tray", "1", "x", "1", None, "France"]] * 2
    book = xlsx_bytes([("Data", [header, *in_workbook])])
    export = csv_bytes(header, as_in_csv)
    exports = [("l/a/e.csv", "UTF-8", export), ("l/b/e.csv", "UTF-8", export), ("l/c/e.csv", "UTF-8", csv_bytes(header[1:], [same[1:]]))]
    csv_files = spark.createDataFrame([(p, e, bytearray(b)) for p, e, b in exports], "path string, encoding string, content binary")
    workbooks = spark.createDataFrame([(p, bytearray(book)) for p in ("l/a/e.xlsx", "l/c/e.xlsx", "l/d/e.xlsx")], "path string, content binary")
    found = deliveries.landing_export_differences(csv_files, workbooks)
    rows = found.select("batch", "stock_code", "quantity", "n_csv", "n_workbook").collect()
    assert sorted(map(tuple, rows)) == [("l/a", "P2", 1, 1, 0), ("l/a", "P2", 4, 0, 1), ("l/a", "P3", 1, 1, 2)]
