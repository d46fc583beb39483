"""Command line: run the whole invoice job over a folder of exports.

    python -m tillroll SOURCE OUT_DIR [--encoding ISO-8859-1] [--home "United Kingdom"] [--single-file]

SOURCE holds CSV exports and/or workbooks (a folder's workbook wins over its CSV). The
job writes one CSV folder per report and a summary text folder under OUT_DIR and prints
the rows written per output. The Spark session comes from the environment (spark-submit
or a local default).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillroll.plans.pipeline import HOME, run_pipeline


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run the invoice line job.")
    parser.add_argument("source", help="folder (or file) of CSV exports and workbooks")
    parser.add_argument("out_dir", help="folder for the report CSV folders and the summary")
    parser.add_argument("--encoding", default="UTF-8", help="character set of CSV files (UTF-8 or ISO-8859-1)")
    parser.add_argument("--home", default=HOME, help="home market left out of the foreign-country ranking")
    parser.add_argument("--single-file", action="store_true", help="write each report as one part file")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tillroll").getOrCreate()
    counts = run_pipeline(spark, args.source, args.out_dir, args.encoding, args.home, args.single_file)
    for row in counts.collect():
        print(f"{row.output}\t{row.n_rows}")


if __name__ == "__main__":
    main()
