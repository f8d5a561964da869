"""Scalar column expressions shared by the operators: rounding, percent change, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def zero_sign(c: Column) -> Column:
    """Report -0.0 as 0.0 (and keep every other value)."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round the exact binary value of a double to ``digits`` decimals, exact halves to even.

    This is the rule of formatting with a fixed number of decimals (Python's ``round(x, 2)``):
    2.675 is stored just below 2.675 and becomes 2.67, 0.125 is an exact half and becomes 0.12.
    ``format_number`` formats the exact binary value with HALF_EVEN, so it is parsed back.
    Non-finite values pass through; -0.0 becomes 0.0.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(F.format_number(c, digits), ",", "")
    rounded = zero_sign(text.cast("double"))
    return F.when(_finite(c), rounded).otherwise(c)


def rint_round(c: Column | str, digits: int = 2) -> Column:
    """Round as ``rint(x * 10^d) / 10^d``: halves of the scaled double go to even.

    This is NumPy's ``ndarray.round`` rule, used for residuals and z-scores. -0.0 becomes 0.0.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**digits)
    return zero_sign(F.rint(c * F.lit(scale)) / F.lit(scale))


def round_array(c: Column | str, digits: int = 2) -> Column:
    """Apply :func:`round_half_even` to every element of an array of doubles."""
    c = F.col(c) if isinstance(c, str) else c
    return F.transform(c, lambda x: round_half_even(x, digits))


def pct_change(new: Column, base: Column) -> Column:
    """``(new - base) / base * 100``, 0.0 when the base is 0, null when either side is null.

    The base is signed: a negative base that rises gives a negative change.
    """
    return (
        F.when(new.isNull() | base.isNull(), F.lit(None).cast("double"))
        .when(base == 0, F.lit(0.0))
        .otherwise((new - base) / base * F.lit(100.0))
    )


def trend_direction(pct: Column) -> Column:
    """``up`` above +1 %, ``down`` below -1 %, otherwise ``flat`` (from the unrounded change)."""
    return F.when(pct > 1, F.lit("up")).when(pct < -1, F.lit("down")).otherwise(F.lit("flat"))


def anomaly_direction(rounded_z: Column) -> Column:
    """``spike`` when the rounded z-score is above 0, otherwise ``drop``."""
    return F.when(rounded_z > 0, F.lit("spike")).otherwise(F.lit("drop"))


def nan_to_null(c: Column) -> Column:
    """Turn NaN into null so it neither spreads through sums nor passes comparisons."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def mean_of_array(c: Column) -> Column:
    """Arithmetic mean of a non-empty array of doubles (null for an empty or null array)."""
    total = F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(c) > 0, total / F.size(c))
