"""Money and percentage expressions.

Line amounts are rounded once, as doubles, and then held as ``decimal(18,2)`` so that
every later sum is exact and independent of partitioning. Sums are returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity, unit_price) -> Column:
    """quantity × unit_price in double arithmetic, rounded to 2 places half away from zero.

    Rounding works on the shortest decimal form of the double, so 3 × 0.415 gives 1.24.
    NULL when the quantity is NULL or the value does not fit ``decimal(18,2)``.
    """
    product = _col(quantity).cast("double") * _col(unit_price)
    return F.round(product, 2).try_cast(AMOUNT_TYPE)


def money_sum(c="amount") -> Column:
    """Exact sum of a decimal money column, returned as a double (NULL over no value)."""
    return F.sum(_col(c)).cast("double")


def exact_sum(c="amount") -> Column:
    """Exact sum of a decimal money column, kept as a decimal for further arithmetic."""
    return F.sum(_col(c))


def round_money(c) -> Column:
    """Round a decimal (or double) to 2 places half away from zero, as a double."""
    return F.round(_col(c), 2).cast("double")


def mean_rounded(c) -> Column:
    """Mean of a decimal money column rounded to 2 places half away from zero, as a double.

    The sum and count are divided as decimals with 16 places kept, so the rounding
    matches that of the exact mean.
    """
    total = F.sum(_col(c)).cast("decimal(24,2)")
    n = F.count(_col(c)).cast("decimal(20,0)")
    return F.round(F.try_divide(total, n), 2).cast("double")


def count_mean_rounded(c) -> Column:
    """Mean of an integer column rounded to 2 places half away from zero, as a double.

    Divided exactly as decimals, so a mean such as 3.975 rounds to 3.98.
    """
    total = F.sum(_col(c)).cast("decimal(20,0)")
    n = F.count(_col(c)).cast("decimal(20,0)")
    return F.round(F.try_divide(total, n), 2).cast("double")


def _percent(part, whole, scale: int) -> Column:
    # decimal(20, s) operands keep 16 places in the quotient, so rounding it to 2 places
    # afterwards gives the same answer as rounding the exact ratio.
    num = _col(part).cast(f"decimal(20,{scale})") * F.lit(100).cast("decimal(3,0)")
    return F.try_divide(num, _col(whole).cast(f"decimal(20,{scale})"))


def percent_half_even(part, whole, scale: int = 0) -> Column:
    """100 × part / whole rounded to 2 places with halves to even; NULL when whole is 0."""
    return F.bround(_percent(part, whole, scale), 2).cast("double")


def percent_half_up(part, whole, scale: int = 0) -> Column:
    """100 × part / whole rounded to 2 places half away from zero; NULL when whole is 0 or NULL."""
    return F.round(_percent(part, whole, scale), 2).cast("double")
