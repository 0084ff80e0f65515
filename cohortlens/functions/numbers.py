"""Rounding, ratios and number-to-text conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even (76.625 -> 76.62)."""
    return F.bround(_col(c).cast("double"), digits)


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def number_text(c) -> Column:
    """A number as text, without a trailing '.0' or thousands separators.

    Whole values print as integers ('36', '64000'); others print with the
    digits they have ('72.4').
    """
    c = _col(c).cast("double")
    whole = c == F.floor(c)
    return F.when(whole, F.floor(c).cast("bigint").cast("string")).otherwise(c.cast("string"))
