"""Null-safe arithmetic for ratios and growth rates.

Spark runs with ANSI mode on, where ``/`` raises on a zero divisor. Every
ratio in the reports is instead *undefined* (null) on a zero or null divisor,
a null term, or a result that is not a finite real number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def finite_or_null(value: Column) -> Column:
    """``value`` as double, null when NaN or infinite; ``-0.0`` becomes ``0.0``."""
    v = value.cast("double")
    return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(_INF)), F.lit(None)).otherwise(
        v + F.lit(0.0)
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, null when undefined."""
    return finite_or_null(F.try_divide(numerator.cast("double"), denominator.cast("double")))


def compound_rate(current: Column, earlier: Column, periods: int) -> Column:
    """Geometric mean growth per period: ``(current / earlier) ** (1 / n) - 1``.

    Null when ``earlier`` is 0 or null or the root is not real (a negative
    ratio with a fractional exponent gives NaN, which becomes null).
    """
    if periods < 1:
        raise ValueError("compound growth needs at least one period")
    return finite_or_null(F.pow(ratio(current, earlier), F.lit(1.0 / periods)) - F.lit(1.0))


def units_or_zero(amount: Column) -> Column:
    """An amount as a unit of value: null and NaN count as 0, negatives stay."""
    return F.when(amount.isNull() | F.isnan(amount), F.lit(0.0)).otherwise(amount)
