"""Column expressions that read the text fields of raw invoice lines.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and behave the same with ANSI mode on or off: a text that does not read
gives NULL instead of an error.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional point (or a point and digits),
# optional exponent, surrounding white space allowed. Written with \z so that a
# trailing line break is not silently accepted.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# The two accepted invoice date layouts, each matched in full.
SLASH_DATE_FORMAT = "M/d/yyyy H:mm"
ISO_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
SLASH_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
ISO_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
DATE_LAYOUTS = (SLASH_DATE_FORMAT, ISO_DATE_FORMAT)

# Further layouts seen in exports, tried after the two accepted ones when dates are repaired.
REPAIR_LAYOUTS = (
    *DATE_LAYOUTS,
    "d/M/yyyy H:mm",
    "yyyy-MM-ddTHH:mm:ss",
    "M/d/yyyy H:mm:ss",
    "yyyy/MM/dd HH:mm",
    "M/d/yy H:mm",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Text as a double, or NULL unless it is plain decimal text (see ``NUMBER_PATTERN``).

    '1e2' reads as 100 and ' 6' as 6; '1,25', '£3.10', 'N/A', 'NaN' and '2.5d' do not read.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def parse_quantity(c) -> Column:
    """Text as an int, truncated toward zero; NULL if unreadable or outside the int range.

    ``try_cast`` from double to int truncates and gives NULL on overflow, in both ANSI
    and legacy mode.
    """
    return parse_number(c).try_cast("int")


def parse_price(c) -> Column:
    """Text as a double; NULL if unreadable. A NULL price drops the line."""
    return parse_number(c)


def _slash_ts(c: Column) -> Column:
    # Guarded by the full-match pattern, the year is the four characters before the space. Put
    # first, it makes a text that a cast reads, which is cheaper than cutting out each field.
    space = F.instr(c, " ")
    month_day = F.replace(F.substring(c, 1, space - 6), F.lit("/"), F.lit("-"))
    text = F.concat(F.substring(c, space - 4, 4), F.lit("-"), month_day, F.substring(c, space, 6), F.lit(":00"))
    return F.when(c.rlike(SLASH_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def _iso_ts(c: Column) -> Column:
    # Guarded by the full-match pattern, every field sits at a fixed position.
    def field(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).try_cast("int")

    # A cast is cheaper, but second 60, the start of the next minute, only reads from the fields.
    from_fields = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), field(18, 2))
    return F.when(c.rlike(ISO_DATE_PATTERN), F.coalesce(c.try_cast("timestamp_ntz"), from_fields))


def layout_ts(c, layout: str) -> Column:
    """Text in one date layout as a wall-clock ``timestamp_ntz``, or NULL.

    The text must match in full and be a real date. ``y``, ``M``, ``d``, ``H``, ``m`` and ``s`` stand for
    digits: a single letter for one or two, several for as many; ``yy`` means 20yy. All other
    characters stand for themselves. Parts of the time that the layout lacks are 0.
    """
    c = _col(c)
    fast = {SLASH_DATE_FORMAT: _slash_ts, ISO_DATE_FORMAT: _iso_ts}.get(layout)
    if fast:
        return fast(c)
    runs = [m[0] for m in re.finditer(r"([yMdHms])\1*|.", layout)]
    fields = [run for run in runs if run[0] in "yMdHms"]
    if sorted({run[0] for run in fields} & set("yMd")) != ["M", "d", "y"] or len({run[0] for run in fields}) != len(fields):
        raise ValueError(f"a date layout needs a year, a month and a day, and nothing twice: {layout}")
    digits = lambda run: r"(\d{1,2})" if len(run) == 1 else rf"(\d{{{len(run)}}})"
    pattern = "^" + "".join(digits(run) if run in fields else re.escape(run) for run in runs) + r"\z"

    def field(letter: str) -> Column:
        at = next((i for i, run in enumerate(fields, 1) if run[0] == letter), None)
        if at is None:
            return F.lit(0)
        value = F.regexp_extract(c, pattern, at).try_cast("int")
        return value + 2000 if fields[at - 1] == "yy" else value

    return F.when(c.rlike(pattern), F.try_make_timestamp_ntz(*map(field, "yMdHms")))


def parse_invoice_ts(c, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """Invoice date text as a wall-clock ``timestamp_ntz``, by the first of ``layouts`` that reads it.

    By default ``M/d/yyyy H:mm`` (month first), then ``yyyy-MM-dd HH:mm:ss``; see :func:`layout_ts`.
    The fields are assembled directly, so no time zone is involved.
    """
    return F.coalesce(*[layout_ts(c, layout) for layout in layouts])


def read_date(c, layouts: Sequence[str]) -> Column:
    """The date (``ts``) and the ``number``, from 1, of the first of ``layouts`` that reads the text, else NULL."""
    read = [(i, layout_ts(c, layout)) for i, layout in enumerate(layouts, 1)]
    return F.coalesce(*[F.when(ts.isNotNull(), F.struct(F.lit(i).alias("number"), ts.alias("ts"))) for i, ts in read])


def date_pattern_name(c) -> Column:
    """Which accepted layout reads the text first, or NULL when neither does."""
    c = _col(c)
    return (
        F.when(_slash_ts(c).isNotNull(), F.lit(SLASH_DATE_FORMAT))
        .when(_iso_ts(c).isNotNull(), F.lit(ISO_DATE_FORMAT))
    )


def normalize_customer_id(c) -> Column:
    """Customer number text with one trailing '.0' removed; nothing else changes.

    '20417.0' and '20417' become one customer, while '007' and '7' stay apart.
    """
    c = _col(c)
    return F.when(c.endswith(".0"), c.substr(F.lit(1), F.length(c) - 2)).otherwise(c)


def year_month(ts) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(_col(ts), "yyyy-MM")


def is_return(quantity) -> Column:
    """A line is a return when its quantity is negative; a NULL quantity is not."""
    return F.coalesce(_col(quantity) < 0, F.lit(False))
