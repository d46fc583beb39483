"""CSV and text outputs, and reading them back.

Results are written as folders of part files with a header row, replacing earlier
content. Money and other fractional columns are written as plain decimal text (never
in exponent form), values keep their leading and trailing spaces, and fields holding
a comma, quote or line break are quoted with quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def plain_decimals(df: DataFrame, scale: int = 2) -> DataFrame:
    """Doubles as ``decimal(38, scale)`` so that CSV text never uses exponent form."""
    cols = [
        F.col(f.name).cast(f"decimal(38,{scale})").alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False, scale: int | None = 2) -> None:
    """Write ``df`` as a CSV folder with a header row, replacing any earlier content.

    Tasks write their part files in parallel; ``single_file`` gathers the rows into one
    task first (keeping a sorted result's order) for consumers that want one file.
    Double columns are written as plain decimals with ``scale`` places (the reports'
    money, means and percentages have two); ``None`` leaves them as Spark writes doubles.
    """
    out = df if scale is None else plain_decimals(df, scale)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path) -> DataFrame:
    """A CSV folder (or list of folders) written by :func:`write_csv`, every field as text."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("inferSchema", False)
        .option("multiLine", True)
        .csv(path)
    )


def write_text_lines(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Write (line_no, text) rows as one UTF-8 text file in line order, replacing earlier content."""
    lines.orderBy("line_no").select("text").coalesce(1).write.mode("overwrite").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text folder written by :func:`write_text_lines`, numbered from 1."""
    whole = spark.read.text(path, wholetext=True)
    # A file ends in a line break, which leaves one empty last element after splitting.
    parts = whole.select(F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "text"), F.size(F.split(F.col("value"), "\n")).alias("n"))
    return parts.where(F.col("pos") < F.col("n") - 1).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "text"
    )
