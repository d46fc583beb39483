"""One spelling for texts that differ only in case, spaces or the form of their accents."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.runtime import ship_package_code

_SPACES = re.compile("[ \t\r\n\u00a0]+")


def tidy_text(text: str | None) -> str | None:
    """Composed accents, single spaces, none at the ends, upper case; None if nothing is left."""
    return _SPACES.sub(" ", unicodedata.normalize("NFC", text)).strip(" ").upper() or None if text else None


def tidy(c) -> Column:
    """:func:`tidy_text` of a column. Apply it to distinct texts, as each value goes through Python."""
    ship_package_code()

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(tidy_text, na_action="ignore")

    return run(c)
