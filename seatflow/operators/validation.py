"""Table constraints and record rules, as tags rather than failures.

``constraint_violations`` lists which raw records would break which constraint,
before any cleaning. ``check_constraints`` applies the stored tables' CHECK and NOT NULL rules
(a null passes a CHECK but fails NOT NULL); ``validate_records`` applies the
rules that requests and records must meet. Both add a sorted ``violations`` array, so a
caller splits good rows from bad with one filter instead of failing a write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatflow.config import SEAT_TYPES
from seatflow.functions.times import parse_feed_date, parse_feed_time
from seatflow.operators.rules import reasons
from seatflow.plans.stored_sql import sql_feed_time


def _c(name: str) -> Column:
    return F.col(name)


def _check(cond: Column) -> Column:
    """A CHECK fails only when the condition is false (null passes)."""
    return F.coalesce(~cond, F.lit(False))


def _not_null(df: DataFrame, cols: list[str]) -> dict:
    return {f"{c}_not_null": _c(c).isNull() for c in cols if c in df.columns}


CONSTRAINTS = {
    "routes": lambda df: {
        "distance_positive": _check(_c("distance_km") > 0),
        **_not_null(df, ["origin", "destination", "distance_km"]),
    },
    "operators": lambda df: {**_not_null(df, ["name"])},
    "schedules": lambda df: {
        "arrival_after_departure": _check(_c("arrival_time") > _c("departure_time")),
        **_not_null(df, ["route_id", "operator_id", "departure_time", "arrival_time", "date"]),
    },
    "occupancy": lambda df: {
        "fare_positive": _check(_c("fare") > 0),
        "total_seats_non_negative": _check(_c("total_seats") >= 0),
        "occupied_seats_non_negative": _check(_c("occupied_seats") >= 0),
        "rate_in_unit_interval": _check(_c("occupancy_rate").between(0, 1)),
        **_not_null(df, ["schedule_id", "seat_type", "total_seats", "occupied_seats", "fare", "timestamp"]),
    },
}


def check_constraints(df: DataFrame, table: str) -> DataFrame:
    """Add ``violations``: the stored table's constraints each row breaks."""
    return df.withColumn("violations", reasons(**CONSTRAINTS[table](df)))


def _length_between(c: Column, lo: int, hi: int) -> Column:
    return F.length(c).between(lo, hi)


def _invalid(cond: Column) -> Column:
    """A record rule fails when its condition is false or unknown."""
    return ~F.coalesce(cond, F.lit(False))


RECORD_RULES = {
    "route": lambda: {
        "origin_length": _invalid(_length_between(_c("origin"), 1, 100)),
        "destination_length": _invalid(_length_between(_c("destination"), 1, 100)),
        "distance_positive": _invalid((_c("distance_km") > 0) & ~F.isnan(_c("distance_km"))),
    },
    "operator": lambda: {
        "name_length": _invalid(_length_between(_c("name"), 1, 100)),
        "email_length": _invalid(_c("contact_email").isNull() | (F.length("contact_email") <= 100)),
        "phone_length": _invalid(_c("contact_phone").isNull() | (F.length("contact_phone") <= 20)),
    },
    "schedule": lambda: {
        "arrival_after_departure": _invalid(_c("arrival_time") > _c("departure_time")),
    },
    "occupancy": lambda: {
        "seat_type": _invalid(_c("seat_type").isin(*SEAT_TYPES)),
        "total_seats_positive": _invalid(_c("total_seats") > 0),
        "occupied_in_range": _invalid((_c("occupied_seats") >= 0) & (_c("occupied_seats") <= _c("total_seats"))),
        "fare_positive": _invalid((_c("fare") > 0) & ~F.isnan(_c("fare"))),
    },
    "request": lambda: {
        "route_id_positive": _invalid(_c("route_id") > 0),
        "seat_type": _invalid(_c("seat_type").isin(*SEAT_TYPES)),
        "rate_in_unit_interval": _invalid(
            _c("current_occupancy_rate").between(0, 1) & ~F.isnan(_c("current_occupancy_rate"))
        ),
        "fare_null_or_positive": _invalid(
            _c("current_fare").isNull() | ((_c("current_fare") > 0) & ~F.isnan(_c("current_fare")))
        ),
    },
}


def validate_records(df: DataFrame, kind: str) -> DataFrame:
    """Add ``violations``: the rules of ``kind`` (route, operator, schedule,
    occupancy or request) that each record breaks."""
    return df.withColumn("violations", reasons(**RECORD_RULES[kind]()))


def _any_null(*names: str) -> Column:
    return F.greatest(*(_c(n).isNull() for n in names))


def _badly_long(name: str) -> Column:
    """Not 1-100 characters; a null is not judged."""
    return F.coalesce(~_length_between(_c(name), 1, 100), F.lit(False))


def _too_long(name: str, most: int) -> Column:
    return F.coalesce(F.length(name) > most, F.lit(False))


def constraint_violations(routes: DataFrame, operators: DataFrame, schedules: DataFrame, occupancy: DataFrame) -> DataFrame:
    """One row for each raw record and constraint of the stored tables that it would break.

    Records are judged as given, except that times and dates are parsed first;
    what can't be parsed counts as null. A null breaks only ``not_null``, and
    NaN is above every number. ``record`` is the id of a route or operator, or
    the file position of a feed record. However often a record comes, each
    constraint that it breaks has one row.
    """
    departure, arrival, day = parse_feed_time("departure_time"), parse_feed_time("arrival_time"), parse_feed_date("date")
    total, occupied, rate = _c("total_seats"), _c("occupied_seats"), _c("occupancy_rate")
    position = F.concat("source_file", F.lit("#"), _c("record_index").cast("string"))
    rules = {
        "routes": (routes, _c("route_id").cast("string"), {
            "not_null": _any_null("origin", "destination", "distance_km"),
            "name_length": _badly_long("origin") | _badly_long("destination"),
            "distance_positive": _c("distance_km") <= 0,
        }),
        "operators": (operators, _c("operator_id").cast("string"), {
            "not_null": _c("name").isNull(),
            "name_length": _badly_long("name"),
            "contact_length": _too_long("contact_email", 100) | _too_long("phone", 20),
        }),
        "schedules": (schedules, position, {
            "not_null": _any_null("schedule_id", "route_id", "operator_id") | departure.isNull() | arrival.isNull() | day.isNull(),
            "arrival_after_departure": arrival <= departure,
        }),
        "occupancy": (occupancy, position, {
            "not_null": _any_null("schedule_id", "seat_type", "total_seats", "occupied_seats", "fare"),
            "fare_positive": _c("fare") <= 0,
            "seats_valid": F.coalesce(total <= 0, F.lit(False)) | F.coalesce(occupied < 0, F.lit(False)) | F.coalesce(occupied > total, F.lit(False)),
            "rate_valid": (rate < 0) | (rate > 1),
            "seat_type_known": ~_c("seat_type").isin(*SEAT_TYPES),
        }),
    }
    found = None
    for name, (df, record, broken) in rules.items():
        rows = df.select(F.lit(name).alias("table_name"), record.alias("record"), F.explode(reasons(**broken)).alias("constraint"))
        found = rows if found is None else found.unionByName(rows)
    return found.distinct()


_TIMES = [sql_feed_time("departure_time"), sql_feed_time("arrival_time")]

CONSTRAINT_VIOLATIONS_SQL = f"""WITH judged AS (
  SELECT 'routes' AS table_name, CAST(route_id AS VARCHAR) AS record, [
    CASE WHEN origin IS NULL OR destination IS NULL OR distance_km IS NULL THEN 'not_null' END,
    CASE WHEN length(origin) NOT BETWEEN 1 AND 100 OR length(destination) NOT BETWEEN 1 AND 100 THEN 'name_length' END,
    CASE WHEN distance_km <= 0 THEN 'distance_positive' END] AS broken
  FROM routes
  UNION ALL SELECT 'operators', CAST(operator_id AS VARCHAR), [
    CASE WHEN name IS NULL THEN 'not_null' END,
    CASE WHEN length(name) NOT BETWEEN 1 AND 100 THEN 'name_length' END,
    CASE WHEN length(contact_email) > 100 OR length(phone) > 20 THEN 'contact_length' END]
  FROM operators
  UNION ALL SELECT 'schedules', source_file || '#' || record_index, [
    CASE WHEN schedule_id IS NULL OR route_id IS NULL OR operator_id IS NULL OR {_TIMES[0]} IS NULL OR {_TIMES[1]} IS NULL
              OR NOT coalesce(regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}'), FALSE) OR TRY_CAST(date AS DATE) IS NULL THEN 'not_null' END,
    CASE WHEN {_TIMES[1]} <= {_TIMES[0]} THEN 'arrival_after_departure' END]
  FROM schedules
  UNION ALL SELECT 'occupancy', source_file || '#' || record_index, [
    CASE WHEN schedule_id IS NULL OR seat_type IS NULL OR total_seats IS NULL OR occupied_seats IS NULL OR fare IS NULL THEN 'not_null' END,
    CASE WHEN fare <= 0 THEN 'fare_positive' END,
    CASE WHEN total_seats <= 0 OR occupied_seats < 0 OR occupied_seats > total_seats THEN 'seats_valid' END,
    CASE WHEN occupancy_rate < 0 OR occupancy_rate > 1 THEN 'rate_valid' END,
    CASE WHEN seat_type NOT IN ('regular', 'premium', 'sleeper') THEN 'seat_type_known' END]
  FROM occupancy),
each AS (SELECT table_name, record, unnest(broken) AS "constraint" FROM judged)
SELECT DISTINCT table_name, record, "constraint" FROM each WHERE "constraint" IS NOT NULL"""
