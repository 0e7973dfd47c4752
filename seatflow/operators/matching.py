"""Master data that was probably entered twice: names that are equal but for a few letters.

Two names within k edits of each other are equal after at most k letters are
deleted from each. So every name is filed under all it can become by k
deletions, and only names that meet there are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands between the two places of a route; no name holds it, as control characters are blanks.
BETWEEN = "\x1f"


def plain_name(name: str) -> Column:
    """The name in lower case, without white space at its ends, inner runs of it as one blank."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)[\s\x1c-\x1f]+", " "))


def shortened(name: Column, deletions: int) -> Column:
    """All texts that the name becomes by up to so many deletions, itself included."""

    def without_one(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(x)), lambda i: F.concat(F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.length(x))))

    known = F.array(name)
    for _ in range(deletions):
        known = F.array_union(known, F.flatten(F.transform(known, lambda x: F.when(F.length(x) > 0, without_one(x)).otherwise(F.array(x)))))
    return known


def close_names(table: DataFrame, key: str, names: list[str], max_edits: int) -> DataFrame:
    """Pairs of different keys whose names are within max_edits of each other, over all names together.

    Rows with the same names are compared as one, then paired with each other.
    """
    plain = table.filter(reduce(lambda a, b: a & b, (F.col(n).isNotNull() for n in names)))
    plain = plain.select(F.col(key).alias("id"), *(plain_name(n).alias(f"n{i}") for i, n in enumerate(names)))
    parts = [f"n{i}" for i in range(len(names))]
    distinct = plain.select(*parts).distinct()
    whole = F.concat_ws(BETWEEN, *parts)
    filed = distinct.select(*parts, F.explode(shortened(whole, max_edits)).alias("_short"))
    others = filed.select(*(F.col(p).alias(f"o_{p}") for p in parts), "_short")
    edits = reduce(lambda a, b: a + b, (F.levenshtein(p, f"o_{p}") for p in parts))
    before = F.struct(*parts) < F.struct(*(F.col(f"o_{p}").alias(p) for p in parts))
    near = filed.join(others, "_short").filter(before).drop("_short").distinct().withColumn("edits", edits).filter(F.col("edits") <= max_edits)
    same = distinct.select(*parts, *(F.col(p).alias(f"o_{p}") for p in parts), F.lit(0).alias("edits"))
    second = plain.select(F.col("id").alias("o_id"), *(F.col(p).alias(f"o_{p}") for p in parts))
    pairs = near.unionByName(same).join(plain, parts).join(second, [f"o_{p}" for p in parts])
    # Rows with the same names meet twice, once from either side.
    pairs = pairs.filter("id <> o_id and (edits > 0 or id < o_id)")
    return pairs.select(F.least("id", "o_id").alias("first_id"), F.greatest("id", "o_id").alias("second_id"), "edits")


def duplicate_master_data(operators: DataFrame, routes: DataFrame, max_edits: int = 1) -> DataFrame:
    """Operators and routes that were probably entered twice, as pairs with the number of edits between them.

    Names differ by case, white space and up to ``max_edits`` letters that were
    inserted, deleted or replaced; for routes both places count together. The
    work grows with the length of names to the power of ``max_edits``.
    """
    if max_edits < 0:
        raise ValueError("max_edits must be >= 0")
    found = [
        close_names(table, key, names, max_edits).select(F.lit(kind).alias("table_name"), "first_id", "second_id", "edits")
        for kind, table, key, names in (("operators", operators, "operator_id", ["name"]), ("routes", routes, "route_id", ["origin", "destination"]))
    ]
    return found[0].unionByName(found[1])
