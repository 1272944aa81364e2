"""Metric formulas of the reports, as column expressions.

Money is summed exactly as decimal and turned into double only for output, so totals do not
depend on how the data is partitioned.  Ratios use `try_divide`, giving null on a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(total: Column | str) -> Column:
    """An exact money total as double."""
    return _col(total).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating-point division, null when the divisor is zero or either side is null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def revenue_per_hour(revenue: Column | str, minutes: Column | str) -> Column:
    """round(revenue / (minutes / 60), 2); the divisor is the unrounded hours."""
    hours = _col(minutes).cast("double") / F.lit(60.0)
    return F.round(F.try_divide(_col(revenue).cast("double"), hours), 2)


def hours(minutes: Column | str) -> Column:
    """round(minutes / 60, 2)."""
    return F.round(_col(minutes).cast("double") / F.lit(60.0), 2)


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """round(numerator / denominator, scale), null for a zero divisor."""
    return F.round(ratio(numerator, denominator), scale)


def month_label(month: Column | str, year: str = "2025") -> Column:
    """The month key with every occurrence of `year` shortened to an apostrophe and two digits."""
    return F.replace(_col(month), F.lit(year), F.lit("'" + year[-2:]))


def whole_number_text(value: Column | str) -> Column:
    """A number rounded half-to-even to a whole number, with a comma every three digits."""
    return F.format_number(_col(value), 0)


def one_decimal_text(value: Column | str) -> Column:
    """A number with exactly one decimal, rounded half-to-even from its binary value, no grouping."""
    return F.call_function("format_number", _col(value), F.lit("0.0"))
