"""Key lookups, paged listings and nested views of the stored tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.operators.analytics import check_date
from seatflow.plans.stored import STORED_TABLES_SQL as _S
from seatflow.plans.stored import Stored


def check_page(skip: int, limit: int) -> None:
    if int(skip) < 0:
        raise ValueError("skip must be >= 0")
    if not 1 <= int(limit) <= 1000:
        raise ValueError("limit must be between 1 and 1000")


def page(df: DataFrame, order_by: list[str], skip: int = 0, limit: int = 100) -> DataFrame:
    """Rows skip+1 .. skip+limit in a total order; plans as a top-k, not a full sort."""
    check_page(skip, limit)
    return df.orderBy(*order_by).offset(int(skip)).limit(int(limit))


def route_by_id(routes: DataFrame, route_ids) -> DataFrame:
    """Stored routes whose id is in ``route_ids``; unknown ids yield nothing."""
    ids = sorted({int(i) for i in route_ids})
    return routes.filter(F.col("route_id").isin(ids))


def active_operators(operators: DataFrame, skip: int = 0, limit: int = 100) -> DataFrame:
    """Active operators by operator_id, one page."""
    return page(operators.filter(F.col("is_active")), ["operator_id"], skip, limit)


def route_listing(routes: DataFrame, page_number: int = 1, size: int = 100) -> DataFrame:
    """One page of routes by route_id, with the route total and page count."""
    if int(page_number) < 1:
        raise ValueError("page must be >= 1")
    check_page(0, size)
    rows = page(routes.select("route_id", "origin", "destination", "distance_km"), ["route_id"], (int(page_number) - 1) * int(size), size)
    total = routes.agg(F.count(F.lit(1)).cast("long").alias("total"))
    return rows.crossJoin(total).withColumn("pages", F.ceil(F.col("total") / F.lit(int(size))).cast("long"))


def time_of_day(text: str | None) -> int | None:
    """HH:MM as seconds since midnight."""
    if text is None:
        return None
    if not re.fullmatch("([01][0-9]|2[0-3]):[0-5][0-9]", text):
        raise ValueError(f"time must be HH:MM, got {text!r}")
    return int(text[:2]) * 3600 + int(text[3:]) * 60


def schedule_search(stored: Stored, route_id=None, operator_id=None, date=None, from_time=None, to_time=None) -> DataFrame:
    """Active schedules by route, operator, service date and UTC time of departure.

    None selects all. A schedule matches if it departs at or after
    ``from_time`` and before ``to_time`` (HH:MM).
    """
    rows = stored.schedules.filter("is_active")
    for column, value in (("route_id", route_id), ("operator_id", operator_id)):
        if value is not None:
            rows = rows.filter(F.col(column) == F.lit(int(value)))
    if (day := check_date(date)) is not None:
        rows = rows.filter(F.col("date") == F.lit(day).cast("date"))
    leaves = F.pmod(F.unix_micros("departure_time"), F.lit(86_400_000_000))
    if (start := time_of_day(from_time)) is not None:
        rows = rows.filter(leaves >= start * 1_000_000)
    if (end := time_of_day(to_time)) is not None:
        rows = rows.filter(leaves < end * 1_000_000)
    info = F.struct("origin", "destination", "distance_km").alias("route_info")
    names = stored.operators.select("operator_id", F.col("name").alias("operator_name"))
    return (
        rows.join(stored.routes.select("route_id", info), "route_id")
        .join(names, "operator_id")
        .select("schedule_id", "route_id", "operator_id", "departure_time", "arrival_time", "route_info", "operator_name")
    )


SCHEDULE_SEARCH_SQL = f"""WITH {_S}
SELECT schedule_id, s.route_id, s.operator_id, departure_time, arrival_time,
       struct_pack(origin := r.origin, destination := r.destination, distance_km := r.distance_km) AS route_info, o.name AS operator_name
FROM s_schedules s JOIN s_routes r USING (route_id) JOIN s_operators o USING (operator_id) WHERE s.is_active"""


ROUTE_STRUCT = ["route_id", "origin", "destination", "distance_km"]


def schedules_for_route(
    stored: Stored, route_id: int = 1001, date="2024-05-29", skip: int = 0, limit: int = 100
) -> DataFrame:
    """Active schedules of one route and service date, route and operator nested."""
    date = check_date(date)
    check_page(skip, limit)
    routes = stored.routes.select("route_id", F.struct(*ROUTE_STRUCT).alias("route"))
    operators = stored.operators.select(
        "operator_id",
        F.struct("operator_id", "name", "contact_email", "contact_phone", "is_active").alias("operator"),
    )
    chosen = stored.schedules.filter(
        F.col("is_active") & (F.col("route_id") == F.lit(int(route_id))) & (F.col("date") == F.lit(date).cast("date"))
    )
    joined = chosen.join(routes, "route_id", "left").join(operators, "operator_id", "left")
    return page(
        joined.select("schedule_id", "departure_time", "arrival_time", "date", "route", "operator"),
        ["schedule_id"],
        skip,
        limit,
    )


def schedule_with_occupancy(stored: Stored, schedule_id=None) -> DataFrame:
    """Each stored schedule with route, operator and its snapshots in time order.

    The snapshot array of a schedule is one value, so a schedule with a very
    large share of all snapshots yields one very large row; pass
    ``schedule_id`` to look up one schedule.
    """
    sched = stored.schedules
    occ = stored.occupancy
    if schedule_id is not None:
        sched = sched.filter(F.col("schedule_id") == F.lit(int(schedule_id)))
        occ = occ.filter(F.col("schedule_id") == F.lit(int(schedule_id)))
    snaps = occ.groupBy("schedule_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "timestamp",
                    "source_file",
                    "record_index",
                    "seat_type",
                    "total_seats",
                    "occupied_seats",
                    "fare",
                    "occupancy_rate",
                )
            )
        ).alias("_snaps")
    )
    routes = stored.routes.select("route_id", F.struct(*ROUTE_STRUCT).alias("route"))
    operators = stored.operators.select("operator_id", F.struct("operator_id", "name", "is_active").alias("operator"))
    nested = F.transform(
        F.coalesce(F.col("_snaps"), F.array()),
        lambda s: F.struct(
            s["seat_type"].alias("seat_type"),
            s["total_seats"].alias("total_seats"),
            s["occupied_seats"].alias("occupied_seats"),
            s["fare"].alias("fare"),
            s["occupancy_rate"].alias("occupancy_rate"),
            s["timestamp"].alias("timestamp"),
        ),
    )
    return (
        sched.join(routes, "route_id", "left")
        .join(operators, "operator_id", "left")
        .join(snaps, "schedule_id", "left")
        .select(
            "schedule_id",
            "route_id",
            "operator_id",
            "departure_time",
            "arrival_time",
            "date",
            "route",
            "operator",
            nested.alias("seat_occupancy"),
        )
    )


SUMMARY_COLUMNS = [
    "schedule_id",
    "route_id",
    "operator_id",
    "departure_time",
    "arrival_time",
    "date",
    "origin",
    "destination",
    "distance_km",
    "operator_name",
    "seat_type",
    "total_seats",
    "occupied_seats",
    "occupancy_rate",
    "fare",
    "occupancy_timestamp",
]


def schedule_occupancy_summary(stored: Stored) -> DataFrame:
    """Active schedules of active operators with route, operator and snapshots.

    Written as snapshots inner-joined to the qualifying schedules, plus one
    row for each qualifying schedule without snapshots. That equals the left
    join from schedules, but keeps the large, possibly skewed snapshot side
    as the streamed side of the join, where adaptive execution can split a
    hot schedule.
    """
    operators = stored.operators.filter(F.col("is_active")).select("operator_id", F.col("name").alias("operator_name"))
    routes = stored.routes.select("route_id", "origin", "destination", "distance_km")
    sched = (
        stored.schedules.filter(F.col("is_active"))
        .join(routes, "route_id")
        .join(operators, "operator_id")
        .select("schedule_id", "route_id", "operator_id", "departure_time", "arrival_time", "date", "origin", "destination", "distance_km", "operator_name")
    )
    snaps = stored.occupancy.select(
        "schedule_id",
        "seat_type",
        "total_seats",
        "occupied_seats",
        "occupancy_rate",
        "fare",
        F.col("timestamp").alias("occupancy_timestamp"),
    )
    with_snaps = snaps.join(sched, "schedule_id")
    without = sched.join(snaps.select("schedule_id"), "schedule_id", "left_anti")
    for name, dtype in [
        ("seat_type", "string"),
        ("total_seats", "int"),
        ("occupied_seats", "int"),
        ("occupancy_rate", "double"),
        ("fare", "double"),
        ("occupancy_timestamp", "timestamp"),
    ]:
        without = without.withColumn(name, F.lit(None).cast(dtype))
    return with_snaps.select(*SUMMARY_COLUMNS).unionByName(without.select(*SUMMARY_COLUMNS))


# ------------------------------------------------------------------ SQL statements for tests
# DuckDB statements of the default calls above over the raw tables as views.

ROUTE_BY_ID_SQL = f"""WITH {_S}
SELECT route_id, origin, destination, distance_km, created_at, updated_at FROM s_routes
WHERE route_id IN (1001, 1002, 99999)"""

ACTIVE_OPERATORS_SQL = f"""WITH {_S}
SELECT operator_id, name, contact_email, contact_phone, is_active, created_at, updated_at
FROM s_operators WHERE is_active ORDER BY operator_id LIMIT 100 OFFSET 0"""

ROUTE_LISTING_SQL = f"""WITH {_S}
SELECT route_id, origin, destination, distance_km, (SELECT count(*) FROM s_routes) AS total,
       CAST(ceil((SELECT count(*) FROM s_routes) / 100) AS BIGINT) AS pages
FROM s_routes ORDER BY route_id LIMIT 100 OFFSET 0"""

SCHEDULES_FOR_ROUTE_SQL = f"""WITH {_S}
SELECT s.schedule_id, s.departure_time, s.arrival_time, s.date,
       struct_pack(route_id := r.route_id, origin := r.origin, destination := r.destination,
                   distance_km := r.distance_km) AS route,
       CASE WHEN o.operator_id IS NOT NULL THEN
         struct_pack(operator_id := o.operator_id, name := o.name, contact_email := o.contact_email,
                     contact_phone := o.contact_phone, is_active := o.is_active) END AS operator
FROM s_schedules s LEFT JOIN s_routes r USING (route_id) LEFT JOIN s_operators o USING (operator_id)
WHERE s.is_active AND s.route_id = 1001 AND s.date = DATE '2024-05-29'
ORDER BY s.schedule_id LIMIT 100 OFFSET 0"""

SCHEDULE_WITH_OCCUPANCY_SQL = f"""WITH {_S},
snaps AS (SELECT schedule_id,
                 list(struct_pack(seat_type := seat_type, total_seats := total_seats, occupied_seats := occupied_seats,
                                  fare := fare, occupancy_rate := occupancy_rate, "timestamp" := "timestamp")
                      ORDER BY "timestamp", source_file, record_index) AS seat_occupancy
          FROM s_occupancy GROUP BY schedule_id)
SELECT s.schedule_id, s.route_id, s.operator_id, s.departure_time, s.arrival_time, s.date,
       CASE WHEN r.route_id IS NOT NULL THEN struct_pack(route_id := r.route_id, origin := r.origin,
            destination := r.destination, distance_km := r.distance_km) END AS route,
       CASE WHEN o.operator_id IS NOT NULL THEN struct_pack(operator_id := o.operator_id, name := o.name,
            is_active := o.is_active) END AS operator,
       coalesce(n.seat_occupancy, []) AS seat_occupancy
FROM s_schedules s LEFT JOIN s_routes r ON r.route_id = s.route_id
LEFT JOIN s_operators o ON o.operator_id = s.operator_id LEFT JOIN snaps n ON n.schedule_id = s.schedule_id"""

SCHEDULE_OCCUPANCY_SUMMARY_SQL = f"""WITH {_S}
SELECT s.schedule_id, s.route_id, s.operator_id, s.departure_time, s.arrival_time, s.date, r.origin, r.destination,
       r.distance_km, o.name AS operator_name, c.seat_type, c.total_seats, c.occupied_seats, c.occupancy_rate, c.fare,
       c."timestamp" AS occupancy_timestamp
FROM s_schedules s JOIN s_routes r ON r.route_id = s.route_id JOIN s_operators o ON o.operator_id = s.operator_id
LEFT JOIN s_occupancy c ON c.schedule_id = s.schedule_id
WHERE s.is_active AND o.is_active"""
