"""Exact money arithmetic and rounding half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Type used to sum money exactly. A double converts through its shortest decimal
# text, so 12.34 sums as 12.34 rather than as its binary neighbour.
MONEY = T.DecimalType(38, 6)
_WHOLE = T.DecimalType(38, 0)


def as_money(c: Column) -> Column:
    return c.cast(MONEY)


def round_half_away(x: Column, places: int) -> Column:
    """Round a double half away from zero on its double value (1.005 -> 1.0 at two
    places, because 1.005 is stored just below the tie)."""
    scale = float(10**places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def _integral_div(a: Column, b: Column) -> Column:
    """Exact truncating division of decimals (BigDecimal.divideToIntegralValue)."""
    return F.call_function("div", a, b)


def exact_ratio_rounded(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Both inputs are exact (longs or decimals). The quotient is rounded with one
    exact integral division, ``floor((2|a|*10^p + |b|) / (2|b|))``, so no
    intermediate rounding can move a value across a tie. NULL when the denominator
    is zero or NULL."""
    scale = 10**places
    a = F.abs(numerator).cast(MONEY)
    b = F.abs(denominator).cast(MONEY)
    whole = _integral_div(a * F.lit(2 * scale).cast(_WHOLE) + b, b * F.lit(2).cast(_WHOLE))
    negative = (numerator < 0) != (denominator < 0)
    signed = F.when(negative, -whole).otherwise(whole)
    return F.when(denominator != 0, signed.cast("double") / F.lit(float(scale)))


def exact_mean_rounded(total: Column, count: Column, places: int) -> Column:
    """Mean of an exact sum over a count, rounded half away from zero; NULL for an
    empty group."""
    return exact_ratio_rounded(total, count, places)


def tip_percentage(tip: Column, fare: Column) -> Column:
    """Tip as a percentage of the fare to one place, in double arithmetic (divide
    first, then multiply); NULL unless the fare is positive."""
    return F.when(fare > 0, round_half_away(F.try_divide(tip, fare) * F.lit(100.0), 1))
