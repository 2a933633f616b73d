"""Exact money arithmetic.

Money is summed as ``decimal`` so that totals are exact to the cent whatever the
partitioning or row order; only the final value becomes ``double``.  Averages
are computed from an exact sum and count and rounded half away from zero to six
decimals, which makes them independent of evaluation order as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AVG_DECIMALS = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_avg(total: Column | str, count: Column | str, scale: int) -> Column:
    """Mean ``total / count`` rounded half away from zero to six decimals, as double.

    ``total`` is an exact sum with ``scale`` decimal places (0 for integers) and
    ``count`` the number of values summed.  The quotient is formed with integer
    arithmetic on decimals, so no intermediate rounding can flip the sixth place.
    NULL when ``count`` is 0 or NULL.
    """
    total, count = _col(total), _col(count)
    units = (total * F.lit(10**scale)).cast("decimal(38,0)")
    num = F.abs(units) * F.lit(2 * 10 ** (AVG_DECIMALS - scale)) + count
    den = count * F.lit(2)
    quotient = ((num - num % den) / den).cast("decimal(38,0)")
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, signed.cast("double") / F.lit(float(10**AVG_DECIMALS)))


def float_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating-point division with IEEE results for a zero denominator.

    NULL when either side is NULL; ``x / 0`` is +Infinity for positive ``x``,
    -Infinity for negative ``x`` and NaN for ``0 / 0``.  Spark's ``/`` would
    raise or return NULL instead, depending on ANSI mode.
    """
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.when(n > 0, F.lit(float("inf")))
              .when(n < 0, F.lit(float("-inf")))
              .otherwise(F.lit(float("nan"))))
        .otherwise(n / d)
    )
