"""Landed CSV and workbook files: decoding, header binding, validation and folder preference."""

import pytest

from filebuild import csv_bytes, xlsx_bytes
from tillroll import clean_lines
from tillroll.schema import REQUIRED_COLUMNS

REQ = list(REQUIRED_COLUMNS)


def csv_files(spark, files):
    rows = [(p, enc, bytearray(b)) for p, enc, b in files]
    return spark.createDataFrame(rows, "path string, encoding string, content binary")


def workbooks(spark, files):
    return spark.createDataFrame([(p, bytearray(b)) for p, b in files], "path string, content binary")


def by_path(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple("" if v is None else v for v in r))


def test_landing_batch_run_statuses(spark, tmp_path):
    # Made-up exports: a good folder, a folder whose file lacks a column, and a folder
    # whose every price is unreadable.
    good = csv_bytes(REQ, [["1", "P", "D", "2", "12/1/2023 8:26", "1.50", "1", "UK"],
                           [None, "P", "D", "1", "12/1/2023 8:26", "2.00", None, "UK"]])
    missing = csv_bytes([c for c in REQ if c != "UnitPrice"], [["1"] * 7])
    no_rows = csv_bytes(REQ, [["9", "P", "D", "1", "12/1/2023 8:26", "x", "1", "UK"]])
    files = csv_files(
        spark,
        [("l/a/export.csv", "UTF-8", good), ("l/b/export.csv", "UTF-8", missing), ("l/c/export.csv", "UTF-8", no_rows)],
    )
    empty_books = workbooks(spark, [])
    from tillroll.plans import pipeline

    out = pipeline.landing_batch_run(spark, files, empty_books, str(tmp_path / "runs"))
    got = {r.batch: (r.status, r.n_clean_rows, r.n_invoices, r.revenue) for r in out.collect()}
    assert got == {
        "l/a": ("ok", 2, 2, 5.0),
        "l/b": ("missing columns", None, None, None),
        "l/c": ("no rows", None, None, None),
    }
    assert (tmp_path / "runs" / "results").exists()


def test_full_run_lists_rejected_files_or_stops(spark, tmp_path):
    """Made-up exports: one good, one without prices, and a workbook cut off in its sheet."""
    from tillroll.plans import pipeline

    good = csv_bytes(REQ, [["1", "P", "Mug", "2", "12/1/2023 8:26", "1.50", "1", "France"]])
    missing = csv_bytes([c for c in REQ if c != "UnitPrice"], [["1"] * 7])
    files = csv_files(spark, [("l/a/export.csv", "UTF-8", good), ("l/b/export.csv", "UTF-8", missing)])
    book = damaged_workbook()
    out = tmp_path / "out"
    found = pipeline.landing_full_run(spark, files, workbooks(spark, [("l/c/export.xlsx", book)]), str(out)).collect()
    assert {r.name: r.value for r in found if r.kind == "rejected"} == {"l/b/export.csv": "UnitPrice", "l/c/export.xlsx": ", ".join(sorted(REQ))}
    assert {r.name: r.value for r in found if r.kind == "answer"}["3"] == "3.00"
    assert {p.name for p in out.iterdir()} == {*pipeline.REPORT_OUTPUTS, "summary"}
    with pytest.raises(ValueError, match="l/b/export.csv lacks UnitPrice"):
        pipeline.landing_full_run(spark, files, workbooks(spark, []), str(tmp_path / "strict"), strict=True)
    with pytest.raises(ValueError, match="no clean"):
        pipeline.landing_full_run(spark, files.where("path like 'l/b%'"), workbooks(spark, []), str(tmp_path / "none"))
    assert not (tmp_path / "strict").exists() and not (tmp_path / "none").exists()


def damaged_workbook() -> bytes:
    """A workbook whose sheet ends in the middle of its second line."""
    import io
    import zipfile

    whole = zipfile.ZipFile(io.BytesIO(xlsx_bytes([("Lines", [REQ, ["1"] * 8, ["2"] * 8])])))
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as cut:
        for name in whole.namelist():
            part = whole.read(name)
            cut.writestr(name, part[: len(part) * 2 // 3] if "worksheets" in name else part)
    return data.getvalue()


def test_damaged_workbook_does_not_stop_other_folders(spark, tmp_path):
    from tillroll.plans import pipeline

    good = csv_files(spark, [("l/a/export.csv", "UTF-8", csv_bytes(REQ, [["1", "P", "D", "2", "12/1/2023 8:26", "1.50", "1", "UK"]]))])
    found = pipeline.landing_batch_run(spark, good, workbooks(spark, [("l/b/export.xlsx", damaged_workbook())]), str(tmp_path / "runs"))
    assert {r.batch: r.status for r in found.collect()} == {"l/a": "ok", "l/b": "missing columns"}
