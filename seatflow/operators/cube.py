"""Occupancy and fare figures for every mix of route, service date and seat type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.functions.numeric import binary_sum, py_round, rounded_mean
from seatflow.operators.analytics import _STATS_OUT, _STATS_SUMS
from seatflow.plans.stored import STORED_TABLES_SQL as _S
from seatflow.plans.stored import Stored


def occupancy_cube(stored: Stored) -> DataFrame:
    """``occupancy_stats`` for every filter by route, date and seat type that any snapshot matches.

    A null route_id, date or seat_type means all. Snapshots are first summed
    per schedule and seat type, before they meet the schedules, so that a busy
    schedule brings a few sums to one task and not all its snapshots. Then
    they are summed per schedule. A schedule has one route and
    one date, so counting those sums counts each schedule once in every row:
    no distinct count is needed, and the eight groupings only read the sums.
    Snapshots of a schedule without a date count in the rows for all dates.
    """
    rate = F.coalesce(F.col("occupancy_rate"), F.lit(0.0))
    sums = stored.occupancy.groupBy("schedule_id", "seat_type").agg(
        F.count(F.lit(1)).alias("n"),
        binary_sum(rate).alias("rates"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
        binary_sum("fare").alias("fares"),
        F.count("fare").alias("n_fares"),
        F.min("fare").alias("min_fare"),
        F.max("fare").alias("max_fare"),
        F.sum("total_seats").alias("seats"),
        F.sum("occupied_seats").alias("occupied"),
    )
    together = [
        (F.min if c.startswith("min") else F.max if c.startswith("max") else F.sum)(c).alias(c)
        for c in sums.columns
        if c not in ("schedule_id", "seat_type")
    ]
    trip = ["route_id", "date", "schedule_id"]
    by_seat = sums.join(stored.schedules.select(*trip), "schedule_id").groupBy(*trip, "seat_type").agg(*together)
    whole = by_seat.groupBy(*trip).agg(*together)
    parts = by_seat.unionByName(whole, allowMissingColumns=True)
    sets = [["seat_type"], ["seat_type", "route_id"], ["seat_type", "date"], ["seat_type", "route_id", "date"]]
    cells = parts.groupingSets(sets, "seat_type", "route_id", "date").agg(
        F.count(F.lit(1)).alias("total_schedules"), F.grouping("date").alias("_all_dates"), *together
    )
    return cells.filter("_all_dates = 1 or date is not null").select(
        "route_id",
        "date",
        "seat_type",
        "total_schedules",
        rounded_mean("rates", "n", 3).alias("average_occupancy_rate"),
        py_round("min_rate", 3).alias("min_occupancy_rate"),
        py_round("max_rate", 3).alias("max_occupancy_rate"),
        F.coalesce(rounded_mean("fares", "n_fares", 2), F.lit(0.0)).alias("average_fare"),
        py_round("min_fare", 2).alias("min_fare"),
        py_round("max_fare", 2).alias("max_fare"),
        F.col("seats").alias("total_seats_available"),
        F.col("occupied").alias("total_seats_occupied"),
    )


OCCUPANCY_CUBE_SQL = f"""WITH {_S},
agg AS (SELECT route_id, date, seat_type, grouping(date) AS all_dates, {_STATS_SUMS}
        FROM s_facts GROUP BY CUBE (route_id, date, seat_type) HAVING count(*) > 0)
SELECT route_id, date, seat_type, {_STATS_OUT}
FROM agg WHERE all_dates = 1 OR date IS NOT NULL"""
