"""Exact sums of money.

Stored money has at most five decimal places.  Summing it as doubles would
make totals depend on the order rows are added in, and the goods-in-transit
tests compare totals with exactly zero.  So money is summed as whole
hundred-thousandths in a decimal, which no total outgrows, and turned back
into a double only for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_POUND = 100_000


def units(col: Column | str) -> Column:
    """Money (double or decimal, at most five places) as a whole number of 1e-5 units."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(UNITS_PER_POUND)).cast("decimal(28,0)")


def from_units(col: Column | str) -> Column:
    """A whole number of 1e-5 units back as a double amount."""
    c = F.col(col) if isinstance(col, str) else col
    return c / F.lit(float(UNITS_PER_POUND))


def exact_sum(col: Column | str) -> Column:
    """The exact sum of a money column, as a double."""
    return from_units(F.sum(units(col)))


def ratio_pct(numerator: Column, denominator: Column, places: int = 6) -> Column:
    """``numerator / denominator * 100`` rounded to ``places``; null on a zero divisor."""
    return F.round(F.try_divide(numerator, denominator) * F.lit(100.0), places)
