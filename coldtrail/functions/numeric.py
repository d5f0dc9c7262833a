"""Rates and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: splits a double into two halves whose products are exact (Dekker).
_SPLITTER = 134217729.0


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round the exact binary value to ``places`` decimals, ties to even.

    2.675 is stored as 2.67499..., so it rounds to 2.67; 0.125 is exact and rounds to
    0.12.  ``value * 10**places`` is itself rounded, so its rounding error is recovered
    with an exact split product and decides the rare products that land on ``.5``.
    """
    scale = float(10 ** places)
    product = value * F.lit(scale)
    c = value * F.lit(_SPLITTER)
    high = c - (c - value)
    low = value - high
    error = -((product - high * F.lit(scale)) - low * F.lit(scale))
    base = F.floor(product)
    tie = (product - base) == 0.5
    rounded = (F.when(tie & (error < 0), base).when(tie & (error > 0), base + 1)
               .otherwise(F.rint(product)))
    return rounded / F.lit(scale)


def round_scaled_half_even(value: Column, places: int = 2) -> Column:
    """Scale by ``10**places``, round the (already rounded) product half to even and scale
    back, as array libraries round: 2.675 gives 2.68 here."""
    scale = float(10 ** places)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def pct_half_even(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``100 * n / d`` rounded half to even; null when ``d`` is zero or null.

    Multiplying first keeps ties exact: 23 of 160 is 14.375 and gives 14.38.
    """
    return round_scaled_half_even(F.try_divide(numerator * F.lit(100.0), denominator), places)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``n / d``, or 0 when either is 0."""
    return (F.when((numerator == 0) | (denominator == 0), F.lit(0.0))
            .otherwise(numerator.cast("double") / denominator))


def not_nan(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)
