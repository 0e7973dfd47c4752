"""Building blocks for rule checks that tag rows instead of dropping them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def failed(condition: Column) -> Column:
    """True only where the failure condition is definitely true (null is false)."""
    return F.coalesce(condition, F.lit(False))


def reasons(**rules: Column) -> Column:
    """Alphabetically sorted array of the names whose failure condition holds."""
    names = sorted(rules)
    return F.array_compact(F.array(*[F.when(failed(rules[n]), F.lit(n)) for n in names]))


def text_length_over(c: Column, limit: int) -> Column:
    return F.length(c) > F.lit(limit)


def bad_name(c: Column, limit: int = 100) -> Column:
    """Null, empty or longer than ``limit`` characters."""
    return c.isNull() | (F.length(c) == 0) | (F.length(c) > F.lit(limit))


def not_positive(c: Column) -> Column:
    """Null, NaN or not above zero (NaN compares above every number in Spark)."""
    return c.isNull() | F.isnan(c) | (c <= F.lit(0))
