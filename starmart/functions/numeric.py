"""Exact decimal rounding of ratios and means.

Spark's ``avg`` of integers is a double, and its decimal division rounds at a
fixed scale before any later ``round``; both can move a last digit.  These
helpers round the exact quotient ``num / den`` half away from zero using
integer arithmetic on decimals:

    a = 2 * |num| * 10^s + |den|,   b = 2 * |den|,   q = (a - a % b) / b

so ``q = floor(|num / den| * 10^s + 1/2)`` exactly (``a - a % b`` is a multiple
of ``b``, so the division is exact); the sign is put back afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import _col

_WORK = "decimal(38,6)"


def round_ratio(num: Column | str, den: Column | str, scale: int, precision: int = 38) -> Column:
    """``num / den`` rounded half up (away from zero) to ``scale`` places, exactly.

    NULL when either side is NULL or the denominator is zero.  ``num`` and
    ``den`` may be integers or decimals with up to six places.
    """
    num, den = _col(num), _col(den)
    a = F.abs(num.cast(_WORK)) * F.lit(2 * 10**scale) + F.abs(den.cast(_WORK))
    b = F.abs(den.cast(_WORK)) * F.lit(2)
    q = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when((num < 0) != (den < 0), -q).otherwise(q)
    value = signed.cast(f"decimal(38,{scale})") / F.lit(10**scale)
    return F.when(den != 0, value.cast(f"decimal({precision},{scale})"))


def exact_mean(total: Column | str, count: Column | str, scale: int, precision: int = 38) -> Column:
    """Mean from an exact sum and a count, rounded half up; NULL for an empty group."""
    return F.when(_col(count) > 0, round_ratio(total, count, scale, precision))


def sign_aware_round(c: Column | str, scale: int) -> Column:
    """Decimal rounding half away from zero (Spark's ``round`` on decimals)."""
    return F.round(_col(c), scale)


def ratio_sort_key(num: Column | str, den: Column | str) -> Column:
    """A decimal(38,20) quotient for ordering ratios: distinct ratios of integers stay distinct."""
    return _col(num).cast("decimal(38,20)") / _col(den).cast("decimal(20,0)")
