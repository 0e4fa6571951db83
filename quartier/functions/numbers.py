"""Numeric expressions: rounding, ratios and zero filling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int = 1) -> Column:
    """Round half to even at ``digits`` decimals (``33.35`` gives ``33.4``)."""
    return F.bround(_col(c), digits)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent(part: Column | str, whole: Column | str, digits: int = 1) -> Column:
    """``part`` as a percentage of ``whole``, rounded half to even.

    The product ``part * 100`` is formed before the single division, so the
    quotient is the double nearest the exact percentage and ties round as
    they would on paper.
    """
    return round_half_even(ratio(_col(part) * 100, whole), digits)


def percent_change(value: Column | str, base: Column | str) -> Column:
    """``(value / base - 1) * 100``, unrounded; null when ``base`` is 0."""
    return (ratio(value, base) - 1) * 100


def zero_fill(c: Column | str) -> Column:
    """A missing count as integer zero."""
    return F.coalesce(_col(c), F.lit(0)).cast("bigint")
