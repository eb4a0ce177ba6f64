"""Numeric column helpers: rounding rules, guarded division and exact sums."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this magnitude a double has no digits below 0.1, and scaling by 10^n could overflow to infinity.
_ROUND_LIMIT = 1e15


def round_even(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves to even, by scaling: ``rint(x * 10^n) / 10^n``.

    This is NumPy's rule (the scaled product is rounded first), used for the columnar reports. NaN and
    infinities pass through; NULL stays NULL.
    """
    scale = float(10**places)
    x = col.cast("double")
    return F.when(F.abs(x) < _ROUND_LIMIT, F.rint(x * F.lit(scale)) / F.lit(scale)).otherwise(x)


# Veltkamp's splitting constant 2^27 + 1: splits a double into two halves whose products are exact.
_SPLIT = 134217729.0


def round_exact(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals on its exact binary value, halves to even (as Python's round).

    ``x * 10^n`` is computed together with its rounding error (Dekker's two-product, in plain double
    arithmetic); when the scaled product lands exactly on a half, the sign of the error says on which side
    the exact value lies, so a near-tie such as 2.675 (stored just below 2.675) rounds down, as it should.
    Where neighbouring doubles lie further apart than ``10^-places``, each is its own nearest rounded value.
    """
    coarse = 2.0 ** math.ceil(52 - places * math.log2(10))
    scale = float(10**places)
    x = col.cast("double")
    s = F.lit(scale)
    product = x * s
    cx = F.lit(_SPLIT) * x
    x_hi = cx - (cx - x)
    x_lo = x - x_hi
    cs = _SPLIT * scale
    s_hi = cs - (cs - scale)
    s_lo = scale - s_hi
    error = ((x_hi * F.lit(s_hi) - product) + x_hi * F.lit(s_lo) + x_lo * F.lit(s_hi)) + x_lo * F.lit(s_lo)
    low = F.floor(product).cast("double")
    tie = (product - low) == F.lit(0.5)
    whole = (
        F.when(tie & (error > 0), low + F.lit(1.0))
        .when(tie & (error < 0), low)
        .otherwise(F.rint(product))
    )
    return F.when(F.abs(x) < coarse, whole / s).otherwise(x)


def money(col: Column) -> Column:
    """Exact decimal sum of a money column, as a double (0 for no rows)."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("double")


def exact_sum(col: Column) -> Column:
    """Exact sum as a double, NULL when there is nothing to add."""
    return F.sum(col).cast("double")


def mean(col: Column) -> Column:
    """Mean of the non-null values as exact sum over count; NULL when there are none.

    Summing exactly (decimals and integers stay exact) makes the mean independent of row order.
    """
    return F.sum(col).cast("double") / F.count(col).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def floor_zero(col: Column) -> Column:
    """``max(x, 0)``; a NULL input gives 0, as the forecast gap requires."""
    return F.greatest(col, F.lit(0.0))
