"""tillroll: invoice line analytics on Spark.

Reads raw retail invoice lines (CSV exports, workbooks or stored tables), types and
cleans them into one fact table, and answers the usual sales questions as lazy
``DataFrame`` functions that Spark plans and distributes.
"""

from tillroll.operators.cleaning import clean_lines
from tillroll.schema import CLEAN_COLUMNS, REQUIRED_COLUMNS, require_columns, require_rows

__all__ = ["CLEAN_COLUMNS", "REQUIRED_COLUMNS", "clean_lines", "require_columns", "require_rows"]
