"""Loading the route and operator metadata files into their stored tables.

Both files are small and bounded (one record per route or operator), yet the
loads are written as ordinary distributed jobs: per-key "first record wins"
is a partial aggregation (``min_by`` on the file row order), and the insert
is an anti join against what is already stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.functions.times import ts_lit
from seatflow.operators.merge import insert_if_absent
from seatflow.operators.rules import bad_name, failed, not_positive, reasons
from seatflow.sources.inputs import ROW_ORDER

ROUTE_COLUMNS = ["route_id", "origin", "destination", "distance_km", "created_at", "updated_at"]
OPERATOR_COLUMNS = [
    "operator_id",
    "name",
    "contact_email",
    "contact_phone",
    "is_active",
    "created_at",
    "updated_at",
]


@dataclass(frozen=True)
class LoadResult:
    """Rows to append to the stored table, and the records set aside."""

    table: DataFrame
    rejects: DataFrame


def _first_per_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    packed = F.min_by(F.struct(*columns), F.col(ROW_ORDER)).alias("_row")
    return df.groupBy(key).agg(packed).select("_row.*")


def route_reasons(df: DataFrame) -> DataFrame:
    """Tag each route record with the rules it breaks."""
    return df.withColumn(
        "reasons",
        reasons(
            missing_id=F.col("route_id").isNull(),
            invalid_origin=bad_name(F.col("origin")),
            invalid_destination=bad_name(F.col("destination")),
            invalid_distance=not_positive(F.col("distance_km")),
        ),
    )


def load_routes(raw: DataFrame, as_of=None, current: DataFrame | None = None) -> LoadResult:
    """Accepted route records, one per route_id (the first in file order).

    Names are kept exactly as given, so reversed or re-cased pairs stay
    separate routes. ``created_at`` is ``as_of``; ``updated_at`` is null.
    Ids already in ``current`` are not inserted again.
    """
    tagged = route_reasons(raw)
    good = tagged.filter(F.size("reasons") == 0)
    first = _first_per_key(good, "route_id", ["route_id", "origin", "destination", "distance_km"])
    table = insert_if_absent(first, current, "route_id").select(
        "route_id",
        "origin",
        "destination",
        "distance_km",
        ts_lit(as_of).alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
    )
    rejects = tagged.filter(F.size("reasons") > 0).drop(ROW_ORDER)
    return LoadResult(table, rejects)


def operator_reasons(df: DataFrame) -> DataFrame:
    phone = F.col("phone") if "phone" in df.columns else F.col("contact_phone")
    return df.withColumn(
        "reasons",
        reasons(
            missing_id=F.col("operator_id").isNull(),
            invalid_name=bad_name(F.col("name")),
            email_too_long=failed(F.length("contact_email") > 100),
            phone_too_long=failed(F.length(phone) > 20),
        ),
    )


def load_operators(raw: DataFrame, as_of=None, current: DataFrame | None = None) -> LoadResult:
    """Accepted operator records, one per operator_id (the first in file order).

    Every loaded operator is active, whatever the file says; the file's
    ``phone`` becomes ``contact_phone``; both audit times are ``as_of``.
    """
    tagged = operator_reasons(raw)
    phone = "phone" if "phone" in raw.columns else "contact_phone"
    good = tagged.filter(F.size("reasons") == 0).withColumnRenamed(phone, "contact_phone")
    first = _first_per_key(good, "operator_id", ["operator_id", "name", "contact_email", "contact_phone"])
    stamp = ts_lit(as_of)
    table = insert_if_absent(first, current, "operator_id").select(
        "operator_id",
        "name",
        "contact_email",
        "contact_phone",
        F.lit(True).alias("is_active"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )
    rejects = tagged.filter(F.size("reasons") > 0).drop(ROW_ORDER)
    return LoadResult(table, rejects)
