"""Consecutive numbers in a total order, without sorting all rows in one task.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the order is cut into fixed ranges, such as landing days. Rows are
numbered within their range, and the row counts of all earlier ranges are
added; only those counts, one row per range, are summed up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, order: list, span: Column, out: str, base: Column | None = None) -> DataFrame:
    """Add ``out`` = base + 1, + 2, ... following ``order`` (a total order).

    ``span`` names the range of a row and never falls along ``order``.
    ``base`` is a column of ``df`` (for example a stored maximum joined in),
    or 0 when omitted.
    """
    rows = df.withColumn("_span", span)
    earlier = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_span").agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select(F.col("_span").alias("_of"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_span").orderBy(*order))
    numbered = rows.withColumn("_place", place).join(starts, F.col("_span").eqNullSafe(F.col("_of")))
    number = F.col("_before") + F.col("_place")
    return numbered.withColumn(out, (number if base is None else base + number).cast("long")).drop("_span", "_of", "_before", "_place")
