"""Access to the stored tables of a folder, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(tables_dir, name))


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice line table: eight text columns plus ``source_file``."""
    return read_table(spark, tables_dir, "invoice_lines_raw")


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of delivered line files."""
    return read_table(spark, tables_dir, "invoice_files")
