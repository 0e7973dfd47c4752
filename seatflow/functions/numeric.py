"""Rounding and averaging that give the same digits on any partitioning.

Three rounding rules occur in the domain:

* ``py_round``: round the exact binary double to N places, exact ties to even
  (the rounding of Python's ``round``). Spark's ``format_number`` formats the
  exact binary value with half-even rounding, so it is used here, except below
  one unit of the last place, where it is known to print 0 for values such as
  0.0005; there the printed value is rounded half-up, which agrees because
  such doubles sit just above the tie.
* ``half_up``: half-up rounding of the printed value (Spark ``round``).
* ``round_to_step_even``: a whole multiple of a step, ties to even (``rint``).

Means of doubles depend on summation order, so means here sum exact numbers
and round once. ``mean_even`` adds up the binary values themselves, as
``py_round`` rounds them, so the mean of one value is that value rounded.
``mean_half_up`` rounds half-up, as a database does with decimals, from the
sum of the values' decimal images.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_round(c, places: int) -> Column:
    x = _col(c)
    unit = 10.0 ** (-places)
    formatted = F.regexp_replace(F.format_number(x, places), ",", "").cast("double")
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(x), x)
        .when(F.abs(x) < F.lit(unit), F.round(x, places))
        .otherwise(formatted)
    )


def half_up(c, places: int) -> Column:
    return F.round(_col(c), places)


def round_to_step_even(c, step: float) -> Column:
    return F.rint(_col(c) / F.lit(step)) * F.lit(step)


def decimal_sum(c, scale: int = 18) -> Column:
    """Order-independent sum of a double column through decimal(38, scale)."""
    return F.sum(_col(c).cast(f"decimal(38,{scale})"))


def mean_decimal(c, scale: int = 18) -> Column:
    """Exact decimal mean of the non-null values; null on no values."""
    x = _col(c)
    return F.try_divide(decimal_sum(x, scale), F.count(x).cast("decimal(20,0)"))


def exact_mean(c, scale: int = 18) -> Column:
    """The exact mean as a double, independent of partitioning."""
    return mean_decimal(c, scale).cast("double")


#: Binary sums count units of 2**-62, which is exact for sizes of 2**-10 and more.
UNITS = 2**62


def binary_sum(c) -> Column:
    """The exact sum of a double column in whole ``UNITS``; such sums can be added up."""
    x = F.abs(_col(c))
    whole = F.floor(x)
    part = ((x - whole) * F.lit(float(UNITS))).cast("long")
    units = whole.cast("decimal(18,0)") * F.lit(UNITS).cast("decimal(19,0)") + part
    return F.sum(F.when(_col(c) < 0, -units).otherwise(units))


def rounded_mean(total, count, places: int) -> Column:
    """``total`` (a ``binary_sum``) over ``count``, rounded to ``places`` with ties to even; null without values."""
    n, scale = _col(count), 10**places
    total = _col(total).cast("decimal(38,0)")
    size = (F.greatest(n, F.lit(1)).cast("decimal(19,0)") * F.lit(UNITS).cast("decimal(19,0)")).cast("decimal(38,0)")
    rest = F.pmod(total, size)
    whole = ((total - rest) / size).cast("decimal(19,0)").cast("long")
    scaled = (rest * F.lit(scale).cast("decimal(6,0)")).cast("decimal(38,0)")
    left = F.pmod(scaled, size)
    digits = whole * scale + ((scaled - left) / size).cast("decimal(19,0)").cast("long")
    twice = (left + left).cast("decimal(38,0)")
    up = (twice > size) | ((twice == size) & (digits % 2 != 0))
    return F.when(n > 0, (digits + up.cast("long")).cast("double") / F.lit(float(scale)))


def mean_even(c, places: int) -> Column:
    """The exact mean of the doubles rounded to ``places`` with ties to even."""
    return rounded_mean(binary_sum(c), F.count(_col(c)), places)


def mean_half_up(c, places: int, precision: int) -> Column:
    """The exact mean rounded half-up into decimal(precision, places)."""
    return F.round(mean_decimal(c), places).cast(f"decimal({precision},{places})")
