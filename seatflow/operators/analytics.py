"""Occupancy, fare and revenue analytics over the stored tables.

Every report here is a grouped aggregation that Spark computes partially on
each input partition before one exchange, so a hot route or schedule is
reduced map-side instead of landing whole in one task. Means are exact
(decimal sums) and rounded as the report states; grouped outputs are small
(one row per route, hour, band ...) and joined to the dimension tables after
aggregating, never before.
"""

from __future__ import annotations

from datetime import date as _date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatflow.functions.numeric import decimal_sum, exact_mean, mean_decimal, mean_even, mean_half_up, py_round
from seatflow.functions.times import hours_between, instant_days_before, midnight_days_before, ts_lit
from seatflow.plans.stored import STORED_TABLES_SQL as _S
from seatflow.plans.stored_sql import sql_mean_rounded, sql_round, sql_sums
from seatflow.plans.stored import Stored, facts


def check_date(value) -> str | None:
    """A service-date argument must be a real yyyy-MM-dd date."""
    if value is None:
        return None
    if isinstance(value, _date):
        return value.isoformat()
    text = str(value)
    if len(text) != 10:
        raise ValueError(f"date must be yyyy-MM-dd, got {value!r}")
    _date.fromisoformat(text)
    return text


def _measures(rate: Column, fare: Column) -> list[Column]:
    """The occupancy_stats measures over a group of snapshots."""
    return [
        F.count_distinct("schedule_id").alias("total_schedules"),
        mean_even(rate, 3).alias("_avg_rate"),
        F.min(rate).alias("_min_rate"),
        F.max(rate).alias("_max_rate"),
        mean_even(fare, 2).alias("_avg_fare"),
        F.min(fare).alias("_min_fare"),
        F.max(fare).alias("_max_fare"),
        F.sum("total_seats").alias("_seats"),
        F.sum("occupied_seats").alias("_occupied"),
    ]


def _rounded_measures() -> list[Column]:
    z = F.lit(0.0)
    return [
        F.coalesce(F.col("total_schedules"), F.lit(0)).cast("long").alias("total_schedules"),
        F.coalesce(F.col("_avg_rate"), z).alias("average_occupancy_rate"),
        F.coalesce(py_round("_min_rate", 3), z).alias("min_occupancy_rate"),
        F.coalesce(py_round("_max_rate", 3), z).alias("max_occupancy_rate"),
        F.coalesce(F.col("_avg_fare"), z).alias("average_fare"),
        F.coalesce(py_round("_min_fare", 2), z).alias("min_fare"),
        F.coalesce(py_round("_max_fare", 2), z).alias("max_fare"),
        F.coalesce(F.col("_seats"), F.lit(0)).cast("long").alias("total_seats_available"),
        F.coalesce(F.col("_occupied"), F.lit(0)).cast("long").alias("total_seats_occupied"),
    ]


def occupancy_facts(stored: Stored, route_id=None, date=None, seat_type=None) -> DataFrame:
    """Stored snapshots with their schedule, under optional ANDed filters.

    Only ``None`` means "no filter"; 0 is an ordinary route id. ``date`` is
    the schedule's service date. Inactive schedules are included.
    """
    date = check_date(date)
    f = facts(stored)
    if route_id is not None:
        f = f.filter(F.col("route_id") == F.lit(int(route_id)))
    if date is not None:
        f = f.filter(F.col("date") == F.lit(date).cast("date"))
    if seat_type is not None:
        f = f.filter(F.col("seat_type") == F.lit(seat_type))
    return f.select(
        "source_file",
        "record_index",
        "schedule_id",
        "route_id",
        "operator_id",
        "departure_time",
        "date",
        "seat_type",
        "total_seats",
        "occupied_seats",
        "fare",
        "occupancy_rate",
        "timestamp",
    )


def occupancy_stats(stored: Stored, route_id=None, date=None, seat_type=None) -> DataFrame:
    """One summary row over the filtered facts; zeros when nothing matches.

    A null rate counts as 0; rates are r3, fares r2 (exact ties to even).
    """
    date = check_date(date)
    f = occupancy_facts(stored, route_id, date, seat_type)
    rate = F.coalesce(F.col("occupancy_rate"), F.lit(0.0))
    return f.agg(*_measures(rate, F.col("fare"))).select(
        *_rounded_measures(),
        F.lit(route_id).cast("long").alias("route_id"),
        F.lit(seat_type).cast("string").alias("seat_type"),
        F.lit(date if date is not None else "all dates").alias("date_range"),
    )


def occupancy_stats_by_route(stored: Stored) -> DataFrame:
    """occupancy_stats for every stored route in one pass; zeros without data."""
    rate = F.coalesce(F.col("occupancy_rate"), F.lit(0.0))
    per_route = facts(stored).groupBy("route_id").agg(*_measures(rate, F.col("fare")))
    return stored.routes.select("route_id", "origin", "destination", "distance_km").join(
        per_route, "route_id", "left"
    ).select("route_id", "origin", "destination", "distance_km", *_rounded_measures())


def route_statistics(stored: Stored, as_of=None, days_back: int = 7) -> DataFrame:
    """Per stored route: recent active schedules left-joined to their snapshots.

    The window holds active schedules whose service date is on or after
    (as_of's date - days_back); there is no upper bound. Null rates and fares
    are skipped; means are rounded half-up into decimals.

    Snapshots are first reduced to one row of exact sums per schedule (a
    partial aggregation, so the hot shuttle schedule shrinks map-side); the
    left join from the window's schedules then pairs one row with one row.
    """
    since = F.date_sub(F.to_date(ts_lit(as_of)), int(days_back))
    window = stored.schedules.filter(F.col("is_active") & (F.col("date") >= since)).select("schedule_id", "route_id")
    per_schedule = stored.occupancy.groupBy("schedule_id").agg(
        decimal_sum("occupancy_rate").alias("rs"),
        F.count("occupancy_rate").alias("rn"),
        decimal_sum("fare").alias("fs"),
        F.count("fare").alias("fn"),
        F.sum("total_seats").alias("seats"),
        F.sum("occupied_seats").alias("occupied"),
    )

    def mean(total: str, n: str, places: int, precision: int) -> Column:
        q = F.try_divide(F.sum(total), F.sum(n).cast("decimal(20,0)"))
        return F.round(q, places).cast(f"decimal({precision},{places})")

    per_route = (
        window.join(per_schedule, "schedule_id", "left")
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("total_schedules"),
            mean("rs", "rn", 3, 5).alias("_rate"),
            mean("fs", "fn", 2, 10).alias("_fare"),
            F.sum("seats").alias("_seats"),
            F.sum("occupied").alias("_occupied"),
        )
    )
    return stored.routes.select("route_id").join(per_route, "route_id", "left").select(
        "route_id",
        F.coalesce(F.col("total_schedules"), F.lit(0)).cast("long").alias("total_schedules"),
        F.coalesce(F.col("_rate"), F.lit(0).cast("decimal(5,3)")).alias("avg_occupancy_rate"),
        F.coalesce(F.col("_fare"), F.lit(0).cast("decimal(10,2)")).alias("avg_fare"),
        F.coalesce(F.col("_seats"), F.lit(0)).cast("long").alias("total_seats_available"),
        F.coalesce(F.col("_occupied"), F.lit(0)).cast("long").alias("total_seats_occupied"),
    )


def route_popularity_recent(stored: Stored, as_of=None, days_back: int = 30) -> DataFrame:
    """Per stored route, the capped mean rate of snapshots landed recently.

    Counted snapshots landed at or after midnight of (as_of's date -
    days_back). 0.5 when none counts; 0 when every counted rate is null.
    """
    since = midnight_days_before(as_of, days_back)
    counted = (
        facts(stored)
        .filter(F.col("landed_at") >= since)
        .groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("_n"), mean_decimal("occupancy_rate").alias("_mean"))
    )
    popularity = (
        F.when(F.col("_n").isNull() | (F.col("_n") == 0), F.lit(0.5).cast("decimal(38,18)"))
        .when(F.col("_mean").isNull(), F.lit(0).cast("decimal(38,18)"))
        .otherwise(F.least(F.lit(1).cast("decimal(38,18)"), F.col("_mean")))
    )
    return stored.routes.select("route_id").join(counted, "route_id", "left").select(
        "route_id", F.round(popularity, 3).cast("decimal(5,3)").alias("popularity")
    )


def popularity_score(mean: Column, sd: Column, n: Column) -> Column:
    """r2 of 0.7 mean + 0.3 (1 - sample sd) clamped to [0, 1]; 0.5 for no rates."""
    spread = F.when(n > 1, F.lit(1.0) - sd).otherwise(F.lit(1.0))
    raw = F.lit(0.7) * mean + F.lit(0.3) * spread
    return F.when(n == 0, F.lit(0.5)).otherwise(py_round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), raw)), 2))


def route_popularity_score(stored: Stored) -> DataFrame:
    """Per stored route, a score from the mean and spread of its rates."""
    per_route = facts(stored).groupBy("route_id").agg(
        exact_mean("occupancy_rate").alias("_mean"),
        F.stddev_samp("occupancy_rate").alias("_sd"),
        F.count("occupancy_rate").alias("_n"),
    )
    n = F.coalesce(F.col("_n"), F.lit(0))
    return stored.routes.select("route_id").join(per_route, "route_id", "left").select(
        "route_id",
        popularity_score(F.col("_mean"), F.col("_sd"), n).alias("popularity_score"),
        n.cast("long").alias("snapshots"),
    )


def system_summary(stored: Stored, as_of=None) -> DataFrame:
    """One row of totals; the last-24-hour counts use each record's landed_at."""
    since = ts_lit(as_of) - F.make_dt_interval(F.lit(0), F.lit(24))
    routes = stored.routes.agg(F.count(F.lit(1)).alias("total_routes"))
    operators = stored.operators.agg(F.count_if(F.col("is_active")).alias("total_operators"))
    schedules = stored.schedules.agg(
        F.count_if(F.col("is_active")).alias("total_schedules"),
        F.count_if(F.col("landed_at") >= since).alias("schedules_last_24h"),
    )
    occupancy = stored.occupancy.agg(
        F.count(F.lit(1)).alias("total_occupancy_records"),
        F.count_if(F.col("landed_at") >= since).alias("occupancy_records_last_24h"),
    )
    return (
        routes.crossJoin(operators)
        .crossJoin(schedules)
        .crossJoin(occupancy)
        .select(
            F.col("total_routes").cast("long"),
            F.col("total_operators").cast("long"),
            F.col("total_schedules").cast("long"),
            F.col("total_occupancy_records").cast("long"),
            F.col("schedules_last_24h").cast("long"),
            F.col("occupancy_records_last_24h").cast("long"),
        )
    )


def freshness_report(occupancy: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Count, newest and oldest landing, and distinct landing days in a window."""
    recent = occupancy.filter(F.col("landed_at") >= instant_days_before(as_of, days))
    return recent.agg(
        F.count(F.lit(1)).cast("long").alias("record_count"),
        F.max("landed_at").alias("latest_load"),
        F.min("landed_at").alias("oldest_load"),
        F.count_distinct(F.to_date("landed_at")).cast("long").alias("load_days"),
    )


def recent_history(stored: Stored, n: int = 50) -> DataFrame:
    """The n newest snapshots per (route, seat type), newest first.

    ``row_number() <= n`` plans as a group limit that keeps at most n rows per
    group on every partition before the exchange, so a busy route shuffles
    only n rows per map task.
    """
    w = Window.partitionBy("route_id", "seat_type").orderBy(
        F.col("timestamp").desc(), F.col("source_file").desc(), F.col("record_index").desc()
    )
    return (
        facts(stored)
        .select("route_id", "seat_type", "source_file", "record_index", "fare", "timestamp")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= int(n))
        .select("route_id", "seat_type", "rank", "source_file", "record_index", "fare", "timestamp")
    )


def history_points(stored: Stored, n: int = 50) -> DataFrame:
    """(route_id, seat_type, history_points, history_mean_fare) over recent_history."""
    return (
        recent_history(stored, n)
        .groupBy("route_id", "seat_type")
        .agg(
            F.count(F.lit(1)).cast("int").alias("history_points"),
            (decimal_sum("fare").cast("double") / F.count(F.lit(1))).alias("history_mean_fare"),
        )
    )


def latest_snapshot(occupancy: DataFrame) -> DataFrame:
    """Newest snapshot per (schedule_id, seat_type), and the pair's snapshot count.

    A max-by aggregation: partial on every partition, so the hot shuttle
    schedule is reduced map-side instead of sorted in one task.
    """
    newest = F.struct("timestamp", "source_file", "record_index")
    keep = F.struct("total_seats", "occupied_seats", "occupancy_rate", "fare", "timestamp")
    return (
        occupancy.groupBy("schedule_id", "seat_type")
        .agg(F.max_by(keep, newest).alias("_s"), F.count(F.lit(1)).cast("long").alias("snapshots"))
        .select("schedule_id", "seat_type", "_s.*", "snapshots")
    )


def occupancy_histogram(stored: Stored, route_id=None) -> DataFrame:
    """Snapshot counts over ten rate bands [i/10, (i+1)/10); 1.0 is in the last."""
    snaps = stored.occupancy if route_id is None else facts(stored).filter(F.col("route_id") == F.lit(int(route_id)))
    rate = F.col("occupancy_rate")
    guess = F.floor(rate * 10).cast("int")
    band = (
        F.when(rate < guess / F.lit(10.0), guess - 1)
        .when(rate >= (guess + 1) / F.lit(10.0), guess + 1)
        .otherwise(guess)
    )
    counted = (
        snaps.filter(rate.isNotNull())
        .select(F.least(F.greatest(band, F.lit(0)), F.lit(9)).alias("band"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("snapshots"))
    )
    spark = stored.routes.sparkSession
    bands = spark.range(10).select(F.col("id").cast("int").alias("band"))
    return bands.join(counted, "band", "left").select(
        (F.col("band") / F.lit(10.0)).alias("bucket_low"),
        ((F.col("band") + 1) / F.lit(10.0)).alias("bucket_high"),
        F.coalesce(F.col("snapshots"), F.lit(0)).cast("long").alias("snapshots"),
    )


def _group_report(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_distinct("schedule_id").cast("long").alias("schedules"),
        F.count(F.lit(1)).cast("long").alias("snapshots"),
        mean_even("occupancy_rate", 3).alias("average_occupancy_rate"),
        mean_even("fare", 2).alias("average_fare"),
    )


def seat_type_breakdown(occupancy: DataFrame) -> DataFrame:
    """Per stored seat type: snapshots, schedules, means and seat totals."""
    return occupancy.groupBy("seat_type").agg(
        F.count(F.lit(1)).cast("long").alias("snapshots"),
        F.count_distinct("schedule_id").cast("long").alias("schedules"),
        mean_even("occupancy_rate", 3).alias("average_occupancy_rate"),
        mean_even("fare", 2).alias("average_fare"),
        F.sum("total_seats").cast("long").alias("total_seats_available"),
        F.sum("occupied_seats").cast("long").alias("total_seats_occupied"),
    )


PEAK_HOURS = (7, 8, 9, 17, 18, 19)
OFF_PEAK_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)


def peak_hours(stored: Stored) -> DataFrame:
    """Occupancy by UTC departure hour, flagged peak or off-peak."""
    f = facts(stored).withColumn("hour", F.hour("departure_time"))
    return _group_report(f, ["hour"]).select(
        "hour",
        "schedules",
        "snapshots",
        "average_occupancy_rate",
        "average_fare",
        F.col("hour").isin(*PEAK_HOURS).alias("is_peak"),
        F.col("hour").isin(*OFF_PEAK_HOURS).alias("is_off_peak"),
    )


def route_daily_trend(stored: Stored) -> DataFrame:
    """Per route and service date (null dates grouped together)."""
    return _group_report(facts(stored), ["route_id", "date"]).select(
        "route_id", "date", "schedules", "snapshots", "average_occupancy_rate", "average_fare"
    )


def _latest_revenue(stored: Stored) -> DataFrame:
    """Latest snapshot per (schedule, seat type) with its exact revenue and schedule."""
    sched = stored.schedules.select("schedule_id", "route_id", "operator_id", "departure_time")
    return latest_snapshot(stored.occupancy).join(sched, "schedule_id", "inner").withColumn(
        "_revenue", F.col("fare").cast("decimal(20,2)") * F.col("occupied_seats").cast("decimal(10,0)")
    )


def revenue_by_route_hour_weekday(stored: Stored) -> DataFrame:
    """Revenue of the latest snapshots per route, ISO weekday and UTC hour."""
    return (
        _latest_revenue(stored)
        .groupBy(
            "route_id",
            (F.weekday("departure_time") + 1).alias("weekday"),
            F.hour("departure_time").alias("hour"),
        )
        .agg(
            F.sum("_revenue").alias("_rev"),
            F.sum("occupied_seats").cast("long").alias("seats_sold"),
            F.count_distinct("schedule_id").cast("long").alias("schedules"),
        )
        .select(
            "route_id",
            F.col("weekday").cast("int"),
            F.col("hour").cast("int"),
            py_round(F.col("_rev").cast("double"), 2).alias("revenue"),
            "seats_sold",
            "schedules",
        )
    )


def demand_by_weekday_hour(stored: Stored) -> DataFrame:
    """Network-wide demand by ISO departure weekday and UTC hour.

    Over all stored snapshots: snapshots, distinct schedules and the exact
    mean occupancy rate (r3); over the latest snapshot of every schedule and
    seat type: seats sold and estimated revenue (r2). One row per weekday and
    hour with at least one snapshot -- the heatmap operators plan capacity
    and peak pricing from.
    """
    f = facts(stored)
    keys = [(F.weekday("departure_time") + 1).cast("int").alias("weekday"), F.hour("departure_time").cast("int").alias("hour")]
    load = f.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("snapshots"),
        F.count_distinct("schedule_id").cast("long").alias("schedules"),
        mean_even("occupancy_rate", 3).alias("average_occupancy_rate"),
    )
    sold = _latest_revenue(stored).groupBy(*keys).agg(
        F.sum("occupied_seats").cast("long").alias("seats_sold"), F.sum("_revenue").alias("_rev")
    )
    return load.join(sold, ["weekday", "hour"], "left").select(
        "weekday",
        "hour",
        "snapshots",
        "schedules",
        "average_occupancy_rate",
        F.coalesce(F.col("seats_sold"), F.lit(0)).cast("long").alias("seats_sold"),
        py_round(F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)), 2).alias("revenue"),
    )


def revenue_per_km(stored: Stored) -> DataFrame:
    """Revenue of each stored route's latest snapshots, and per kilometre."""
    per_route = _latest_revenue(stored).groupBy("route_id").agg(F.sum("_revenue").alias("_rev"))
    rev = F.coalesce(F.col("_rev").cast("double"), F.lit(0.0))
    return stored.routes.select("route_id", "distance_km").join(per_route, "route_id", "left").select(
        "route_id",
        "distance_km",
        py_round(rev, 2).alias("revenue"),
        py_round(rev / F.col("distance_km"), 2).alias("revenue_per_km"),
    )


def route_profile(stored: Stored) -> DataFrame:
    """Per route with stored schedules: busiest hour, dates, fare range, counts."""
    sched = stored.schedules.withColumn("hour", F.hour("departure_time"))
    per_hour = sched.groupBy("route_id", "hour").agg(F.count(F.lit(1)).alias("_n"))
    busiest = per_hour.groupBy("route_id").agg(
        F.max_by("hour", F.struct(F.col("_n"), -F.col("hour"))).alias("busiest_hour"),
        F.sum("_n").cast("long").alias("schedules"),
    )
    dates = sched.groupBy("route_id").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    fares = facts(stored).groupBy("route_id").agg(
        F.min("fare").alias("min_fare"), F.max("fare").alias("max_fare"), F.count(F.lit(1)).alias("_snaps")
    )
    return (
        busiest.join(dates, "route_id")
        .join(fares, "route_id", "left")
        .select(
            "route_id",
            "schedules",
            F.col("busiest_hour").cast("int"),
            "first_date",
            "last_date",
            "min_fare",
            "max_fare",
            F.coalesce(F.col("_snaps"), F.lit(0)).cast("long").alias("snapshots"),
        )
    )


def schedules_by_time_of_day(
    stored: Stored, start_hour: int = 6, end_hour: int = 10, origin=None, destination=None
) -> DataFrame:
    """Active schedules departing in [start_hour, end_hour) UTC, between places."""
    if not (0 <= int(start_hour) < int(end_hour) <= 24):
        raise ValueError("need 0 <= start_hour < end_hour <= 24")
    day_us = 86_400_000_000
    t = F.pmod(F.unix_micros("departure_time"), F.lit(day_us))
    routes = stored.routes.select("route_id", "origin", "destination")
    if origin is not None:
        routes = routes.filter(F.col("origin") == F.lit(origin))
    if destination is not None:
        routes = routes.filter(F.col("destination") == F.lit(destination))
    return (
        stored.schedules.filter(
            F.col("is_active")
            & (t >= F.lit(int(start_hour) * 3_600_000_000))
            & (t < F.lit(int(end_hour) * 3_600_000_000))
        )
        .join(routes, "route_id")
        .select("schedule_id", "route_id", "origin", "destination", "departure_time", "date")
    )


LEAD_TIME_BANDS = (("0-2", 2), ("2-12", 12), ("12-24", 24), ("24-48", 48), ("48-72", 72))


def lead_time_band(h: Column) -> Column:
    expr = F.when(h < 0, F.lit("after"))
    for name, upper in LEAD_TIME_BANDS:
        expr = expr.when(h < upper, F.lit(name))
    return expr.otherwise(F.lit("72+"))


def lead_time_fill(stored: Stored) -> DataFrame:
    """Booking curve: mean rate per route by hours before departure."""
    h = hours_between("departure_time", "timestamp")
    return (
        facts(stored)
        .withColumn("band", lead_time_band(h))
        .groupBy("route_id", "band")
        .agg(
            F.count(F.lit(1)).cast("long").alias("snapshots"),
            mean_even("occupancy_rate", 3).alias("average_occupancy_rate"),
        )
    )


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict) -> DataFrame:
    """Exact continuous percentiles of ``value`` per group, and the group size.

    For probability p the position is p (n - 1) in ascending order, and the
    result interpolates linearly between the neighbouring values. One
    aggregation keeps a count per distinct value, partly before the shuffle:
    for fares (2 decimals, below the 100,000 cap) at most 10^7 counts per group
    however many snapshots the group has. Nulls don't count.
    """
    at = F.percentile(value, F.array(*(F.lit(float(p)) for p in probs.values())))
    found = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), at.alias("_at"))
    return found.select(*keys, "n", *(F.get("_at", F.lit(i)).alias(name) for i, name in enumerate(probs)))


def fare_outliers(stored: Stored, min_group: int = 10) -> DataFrame:
    """Snapshots outside [q1 - 1.5 IQR, q3 + 1.5 IQR] of their (route, seat type).

    Quartiles are exact continuous percentiles over groups of at least
    ``min_group`` snapshots (see ``exact_quantiles``). The per-group bounds
    are one row per route and seat type, so joining them back is a
    small-side join.
    """
    f = facts(stored).select("source_file", "record_index", "route_id", "seat_type", "fare")
    bounds = exact_quantiles(f, ["route_id", "seat_type"], "fare", {"q1": 0.25, "q3": 0.75}).filter(
        F.col("n") >= int(min_group)
    )
    iqr = F.col("q3") - F.col("q1")
    return (
        f.join(bounds, ["route_id", "seat_type"])
        .filter((F.col("fare") < F.col("q1") - F.lit(1.5) * iqr) | (F.col("fare") > F.col("q3") + F.lit(1.5) * iqr))
        .select("source_file", "record_index", "route_id", "seat_type", "fare", "q1", "q3")
    )


def operator_occupancy(stored: Stored) -> DataFrame:
    """Per stored operator with snapshots: counts, means and latest-snapshot revenue."""
    per_op = _group_report(facts(stored), ["operator_id"])
    revenue = _latest_revenue(stored).groupBy("operator_id").agg(F.sum("_revenue").alias("_rev"))
    return (
        stored.operators.select("operator_id", "name", "is_active")
        .join(per_op, "operator_id")
        .join(revenue, "operator_id", "left")
        .select(
            "operator_id",
            "name",
            "is_active",
            "schedules",
            "snapshots",
            "average_occupancy_rate",
            "average_fare",
            py_round(F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)), 2).alias("revenue"),
        )
    )


def routes_per_operator(stored: Stored) -> DataFrame:
    """Per stored operator: distinct routes, schedules and active schedules."""
    per_op = stored.schedules.groupBy("operator_id").agg(
        F.count_distinct("route_id").alias("_routes"),
        F.count(F.lit(1)).alias("_schedules"),
        F.count_if(F.col("is_active")).alias("_active"),
    )
    return stored.operators.select("operator_id", "name").join(per_op, "operator_id", "left").select(
        "operator_id",
        "name",
        F.coalesce(F.col("_routes"), F.lit(0)).cast("long").alias("routes"),
        F.coalesce(F.col("_schedules"), F.lit(0)).cast("long").alias("schedules"),
        F.coalesce(F.col("_active"), F.lit(0)).cast("long").alias("active_schedules"),
    )


def routes_ranked_30d(stored: Stored, as_of=None, days: int = 30) -> DataFrame:
    """Routes ranked by exact mean rate over service dates [as_of - days, as_of).

    The ranking window runs over one row per route (routes never grow with
    the data), after the aggregation has reduced the facts.
    """
    today = F.to_date(ts_lit(as_of))
    per_route = (
        facts(stored)
        .filter((F.col("date") >= F.date_sub(today, int(days))) & (F.col("date") < today))
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("snapshots"),
            mean_decimal("occupancy_rate").alias("_mean"),
            mean_even("occupancy_rate", 3).alias("average_occupancy_rate"),
        )
    )
    return per_route.select(
        "route_id",
        "snapshots",
        "average_occupancy_rate",
        F.rank().over(Window.orderBy(F.col("_mean").desc())).cast("int").alias("rank"),
    )


def lag_within_groups(df: DataFrame, keys: list[str], order: list[str], payload: list[str], bucket: Column) -> DataFrame:
    """Add ``_p``: the previous row's ``payload`` within ``keys`` in ``order``.

    A plain window partitioned by ``keys`` sorts a hot group in one task.
    Here the window is partitioned by ``keys`` plus ``bucket`` (a coarsening
    of the first ordering column that preserves order), so a hot group is
    spread over many tasks. The first row of each bucket takes as predecessor
    the last row of the group's previous non-empty bucket, found on a summary
    of one row per (group, bucket).
    """
    row = F.struct(*order, *[c for c in payload if c not in order])
    rows = df.withColumn("_b", bucket)
    local = rows.withColumn("_p", F.lag(row).over(Window.partitionBy(*keys, "_b").orderBy(*order)))
    ends = rows.groupBy(*keys, "_b").agg(F.max_by(row, F.struct(*order)).alias("_last"))
    carry = ends.select(
        *keys, "_b", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")).alias("_carry")
    )
    return (
        local.join(carry, [*keys, "_b"], "left")
        .withColumn("_p", F.coalesce("_p", "_carry"))
        .drop("_b", "_carry")
    )


def with_previous_snapshot(occupancy: DataFrame, payload: list[str]) -> DataFrame:
    """Snapshots that have an earlier one of the same schedule and seat type, as ``_p``.

    Snapshots of a pair are ordered by time, then file position; the
    predecessor is found per hour of snapshot time and carried across hours,
    so the hot shuttle schedule is not sorted in one task.
    """
    keys, order = ["schedule_id", "seat_type"], ["timestamp", "source_file", "record_index"]
    rows = occupancy.select(*keys, *order, *payload)
    return lag_within_groups(rows, keys, order, payload, F.date_trunc("hour", "timestamp")).filter("_p is not null")


def booking_pace(occupancy: DataFrame) -> DataFrame:
    """Seat change and hours since the previous snapshot of the same pair."""
    return with_previous_snapshot(occupancy, ["occupied_seats"]).select(
        "source_file",
        "record_index",
        "schedule_id",
        "seat_type",
        (F.col("occupied_seats") - F.col("_p.occupied_seats")).cast("int").alias("seats_change"),
        hours_between("timestamp", "_p.timestamp").alias("hours_since_previous"),
        F.col("_p.source_file").alias("previous_source_file"),
        F.col("_p.record_index").alias("previous_record_index"),
    )


# ------------------------------------------------------------------ SQL statements for tests
# Plain DuckDB statements of the reports above, over the raw tables as views,
# used by the tests to check the DataFrame code.


OCCUPANCY_FACTS_SQL = f"""WITH {_S}
SELECT source_file, record_index, schedule_id, route_id, operator_id, departure_time, date, seat_type,
       total_seats, occupied_seats, fare, occupancy_rate, "timestamp"
FROM s_facts"""

_STATS_SUMS = f"""count(DISTINCT schedule_id) AS total_schedules,
  {sql_sums('coalesce(occupancy_rate, 0)', 'rate')}, {sql_sums('fare', 'fare')},
  min(coalesce(occupancy_rate, 0)) AS min_rate, max(coalesce(occupancy_rate, 0)) AS max_rate,
  min(fare) AS min_fare, max(fare) AS max_fare,
  sum(total_seats) AS seats, sum(occupied_seats) AS occupied"""

_STATS_OUT = f"""CAST(coalesce(total_schedules, 0) AS BIGINT) AS total_schedules,
  coalesce({sql_mean_rounded('rate', 3)}, 0) AS average_occupancy_rate,
  coalesce({sql_round('min_rate', 3)}, 0) AS min_occupancy_rate,
  coalesce({sql_round('max_rate', 3)}, 0) AS max_occupancy_rate,
  coalesce({sql_mean_rounded('fare', 2)}, 0) AS average_fare,
  coalesce({sql_round('min_fare', 2)}, 0) AS min_fare,
  coalesce({sql_round('max_fare', 2)}, 0) AS max_fare,
  CAST(coalesce(seats, 0) AS BIGINT) AS total_seats_available,
  CAST(coalesce(occupied, 0) AS BIGINT) AS total_seats_occupied"""

OCCUPANCY_STATS_SQL = f"""WITH {_S},
agg AS (SELECT {_STATS_SUMS} FROM s_facts)
SELECT {_STATS_OUT}, CAST(NULL AS BIGINT) AS route_id, CAST(NULL AS VARCHAR) AS seat_type,
       'all dates' AS date_range
FROM agg"""

OCCUPANCY_STATS_BY_ROUTE_SQL = f"""WITH {_S},
agg AS (SELECT route_id, {_STATS_SUMS} FROM s_facts GROUP BY route_id)
SELECT r.route_id, r.origin, r.destination, r.distance_km, {_STATS_OUT}
FROM s_routes r LEFT JOIN agg USING (route_id)"""

_GROUP_SUMS = f"""count(DISTINCT schedule_id) AS schedules, count(*) AS snapshots,
  {sql_sums('occupancy_rate', 'rate')}, {sql_sums('fare', 'fare')}"""
_GROUP_OUT = f"""{sql_mean_rounded('rate', 3)} AS average_occupancy_rate, {sql_mean_rounded('fare', 2)} AS average_fare"""

ROUTE_STATISTICS_SQL = f"""WITH {_S},
win AS (SELECT schedule_id, route_id FROM s_schedules
        WHERE is_active AND date >= DATE '2024-05-20' - INTERVAL 7 DAY),
agg AS (
  SELECT w.route_id, count(DISTINCT w.schedule_id) AS n, {sql_sums('o.occupancy_rate', 'rate')},
         {sql_sums('o.fare', 'fare')}, sum(o.total_seats) AS seats, sum(o.occupied_seats) AS occ
  FROM win w LEFT JOIN s_occupancy o USING (schedule_id) GROUP BY w.route_id)
SELECT r.route_id, CAST(coalesce(a.n, 0) AS BIGINT) AS total_schedules,
       CAST(coalesce({sql_mean_rounded('rate', 3, False)}, 0) AS DECIMAL(5, 3)) AS avg_occupancy_rate,
       CAST(coalesce({sql_mean_rounded('fare', 2, False)}, 0) AS DECIMAL(10, 2)) AS avg_fare,
       CAST(coalesce(a.seats, 0) AS BIGINT) AS total_seats_available,
       CAST(coalesce(a.occ, 0) AS BIGINT) AS total_seats_occupied
FROM s_routes r LEFT JOIN agg a USING (route_id)"""

ROUTE_POPULARITY_RECENT_SQL = f"""WITH {_S},
agg AS (SELECT route_id, count(*) AS n, {sql_sums('occupancy_rate', 'rate')} FROM s_facts
        WHERE landed_at >= TIMESTAMP '2024-04-20 00:00:00' GROUP BY route_id)
SELECT r.route_id,
       CAST(CASE WHEN a.n IS NULL THEN 0.5 WHEN a.rate_n = 0 THEN 0
                 ELSE least(1.0, {sql_mean_rounded('rate', 3, False)}) END AS DECIMAL(5, 3)) AS popularity
FROM s_routes r LEFT JOIN agg a USING (route_id)"""

ROUTE_POPULARITY_SCORE_SQL = f"""WITH {_S},
per_route AS (SELECT route_id, avg(occupancy_rate) AS m, stddev_samp(occupancy_rate) AS sd,
                     count(occupancy_rate) AS n FROM s_facts GROUP BY route_id)
SELECT r.route_id,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 0.5
            ELSE {sql_round('greatest(0.0, least(1.0, 0.7 * p.m + 0.3 * CASE WHEN p.n > 1 THEN 1 - p.sd ELSE 1 END))', 2)}
       END AS popularity_score,
       CAST(coalesce(p.n, 0) AS BIGINT) AS snapshots
FROM s_routes r LEFT JOIN per_route p USING (route_id)"""

SYSTEM_SUMMARY_SQL = f"""WITH {_S}
SELECT (SELECT count(*) FROM s_routes) AS total_routes,
       (SELECT count(*) FROM s_operators WHERE is_active) AS total_operators,
       (SELECT count(*) FROM s_schedules WHERE is_active) AS total_schedules,
       (SELECT count(*) FROM s_occupancy) AS total_occupancy_records,
       (SELECT count(*) FROM s_schedules WHERE landed_at >= TIMESTAMP '2024-05-19 00:00:00') AS schedules_last_24h,
       (SELECT count(*) FROM s_occupancy WHERE landed_at >= TIMESTAMP '2024-05-19 00:00:00') AS occupancy_records_last_24h"""

FRESHNESS_REPORT_SQL = f"""WITH {_S}
SELECT count(*) AS record_count, max(landed_at) AS latest_load, min(landed_at) AS oldest_load,
       count(DISTINCT CAST(landed_at AS DATE)) AS load_days
FROM s_occupancy WHERE landed_at >= TIMESTAMP '2024-05-13 00:00:00'"""

RECENT_HISTORY_SQL = f"""WITH {_S},
ranked AS (SELECT route_id, seat_type, source_file, record_index, fare, "timestamp",
                  row_number() OVER (PARTITION BY route_id, seat_type
                                     ORDER BY "timestamp" DESC, source_file DESC, record_index DESC) AS rank
           FROM s_facts)
SELECT route_id, seat_type, CAST(rank AS INTEGER) AS rank, source_file, record_index, fare, "timestamp"
FROM ranked WHERE rank <= 50"""

LATEST_SNAPSHOT_SQL = f"""WITH {_S}
SELECT schedule_id, seat_type, total_seats, occupied_seats, occupancy_rate, fare, "timestamp", snapshots
FROM (SELECT *, row_number() OVER (PARTITION BY schedule_id, seat_type
                                   ORDER BY "timestamp" DESC, source_file DESC, record_index DESC) AS k,
             count(*) OVER (PARTITION BY schedule_id, seat_type) AS snapshots
      FROM s_occupancy) WHERE k = 1"""

OCCUPANCY_HISTOGRAM_SQL = f"""WITH {_S},
bands AS (SELECT CAST(i AS INTEGER) AS b FROM range(10) t(i)),
tagged AS (SELECT (SELECT max(b) FROM bands WHERE b / 10.0 <= o.occupancy_rate) AS b FROM s_occupancy o)
SELECT b / 10.0 AS bucket_low, (b + 1) / 10.0 AS bucket_high,
       (SELECT count(*) FROM tagged t WHERE t.b = bands.b) AS snapshots
FROM bands"""

SEAT_TYPE_BREAKDOWN_SQL = f"""WITH {_S},
agg AS (SELECT seat_type, {_GROUP_SUMS}, sum(total_seats) AS seats, sum(occupied_seats) AS occ
        FROM s_occupancy GROUP BY seat_type)
SELECT seat_type, snapshots, schedules, {_GROUP_OUT},
       CAST(seats AS BIGINT) AS total_seats_available, CAST(occ AS BIGINT) AS total_seats_occupied
FROM agg"""

PEAK_HOURS_SQL = f"""WITH {_S},
agg AS (SELECT CAST(hour(departure_time) AS INTEGER) AS hour, {_GROUP_SUMS} FROM s_facts GROUP BY 1)
SELECT hour, schedules, snapshots, {_GROUP_OUT},
       hour IN (7, 8, 9, 17, 18, 19) AS is_peak, hour IN (22, 23, 0, 1, 2, 3, 4, 5) AS is_off_peak
FROM agg"""

ROUTE_DAILY_TREND_SQL = f"""WITH {_S},
agg AS (SELECT route_id, date, {_GROUP_SUMS} FROM s_facts GROUP BY route_id, date)
SELECT route_id, date, schedules, snapshots, {_GROUP_OUT} FROM agg"""

_LATEST_REVENUE = """
latest AS (SELECT * FROM s_occupancy
           QUALIFY row_number() OVER (PARTITION BY schedule_id, seat_type
                                      ORDER BY "timestamp" DESC, source_file DESC, record_index DESC) = 1),
lrev AS (SELECT l.*, s.route_id, s.operator_id, s.departure_time,
                CAST(l.fare AS DECIMAL(20, 2)) * l.occupied_seats AS revenue
         FROM latest l JOIN s_schedules s USING (schedule_id))"""

REVENUE_BY_ROUTE_HOUR_WEEKDAY_SQL = f"""WITH {_S}, {_LATEST_REVENUE}
SELECT route_id, CAST(isodow(departure_time) AS INTEGER) AS weekday, CAST(hour(departure_time) AS INTEGER) AS hour,
       {sql_round('CAST(sum(revenue) AS DOUBLE)', 2)} AS revenue, CAST(sum(occupied_seats) AS BIGINT) AS seats_sold,
       count(DISTINCT schedule_id) AS schedules
FROM lrev GROUP BY route_id, isodow(departure_time), hour(departure_time)"""

DEMAND_BY_WEEKDAY_HOUR_SQL = f"""WITH {_S}, {_LATEST_REVENUE},
load AS (SELECT CAST(isodow(departure_time) AS INTEGER) AS weekday, CAST(hour(departure_time) AS INTEGER) AS hour,
                count(*) AS snapshots, count(DISTINCT schedule_id) AS schedules, {sql_sums('occupancy_rate', 'rate')}
         FROM s_facts GROUP BY ALL),
sold AS (SELECT CAST(isodow(departure_time) AS INTEGER) AS weekday, CAST(hour(departure_time) AS INTEGER) AS hour,
                sum(occupied_seats) AS seats, CAST(sum(revenue) AS DOUBLE) AS rev FROM lrev GROUP BY ALL)
SELECT l.weekday, l.hour, l.snapshots, l.schedules, {sql_mean_rounded('rate', 3)} AS average_occupancy_rate,
       CAST(coalesce(s.seats, 0) AS BIGINT) AS seats_sold, {sql_round('coalesce(s.rev, 0)', 2)} AS revenue
FROM load l LEFT JOIN sold s USING (weekday, hour)"""

REVENUE_PER_KM_SQL = f"""WITH {_S}, {_LATEST_REVENUE},
per_route AS (SELECT route_id, CAST(sum(revenue) AS DOUBLE) AS rev FROM lrev GROUP BY route_id)
SELECT r.route_id, r.distance_km, {sql_round('coalesce(p.rev, 0)', 2)} AS revenue,
       {sql_round('coalesce(p.rev, 0) / r.distance_km', 2)} AS revenue_per_km
FROM s_routes r LEFT JOIN per_route p USING (route_id)"""

ROUTE_PROFILE_SQL = f"""WITH {_S},
per_hour AS (SELECT route_id, hour(departure_time) AS h, count(*) AS n FROM s_schedules GROUP BY ALL),
busiest AS (SELECT route_id, h FROM per_hour QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY n DESC, h) = 1),
sched AS (SELECT route_id, count(*) AS schedules, min(date) AS first_date, max(date) AS last_date
          FROM s_schedules GROUP BY route_id),
fares AS (SELECT route_id, min(fare) AS min_fare, max(fare) AS max_fare, count(*) AS snapshots
          FROM s_facts GROUP BY route_id)
SELECT s.route_id, s.schedules, CAST(b.h AS INTEGER) AS busiest_hour, s.first_date, s.last_date,
       f.min_fare, f.max_fare, CAST(coalesce(f.snapshots, 0) AS BIGINT) AS snapshots
FROM sched s JOIN busiest b USING (route_id) LEFT JOIN fares f USING (route_id)"""

SCHEDULES_BY_TIME_OF_DAY_SQL = f"""WITH {_S}
SELECT s.schedule_id, s.route_id, r.origin, r.destination, s.departure_time, s.date
FROM s_schedules s JOIN s_routes r USING (route_id)
WHERE s.is_active
  AND CAST(s.departure_time AS TIME) >= TIME '06:00:00' AND CAST(s.departure_time AS TIME) < TIME '10:00:00'"""

LEAD_TIME_FILL_SQL = f"""WITH {_S},
banded AS (SELECT route_id, occupancy_rate,
                  epoch_us(departure_time) - epoch_us("timestamp") AS us FROM s_facts),
named AS (SELECT route_id, occupancy_rate,
                 CASE WHEN us < 0 THEN 'after' WHEN us < 2 * 3600e6 THEN '0-2' WHEN us < 12 * 3600e6 THEN '2-12'
                      WHEN us < 24 * 3600e6 THEN '12-24' WHEN us < 48 * 3600e6 THEN '24-48'
                      WHEN us < 72 * 3600e6 THEN '48-72' ELSE '72+' END AS band FROM banded),
agg AS (SELECT route_id, band, count(*) AS snapshots, {sql_sums('occupancy_rate', 'rate')} FROM named GROUP BY ALL)
SELECT route_id, band, snapshots, {sql_mean_rounded('rate', 3)} AS average_occupancy_rate FROM agg"""

FARE_OUTLIERS_SQL = f"""WITH {_S},
b AS (SELECT route_id, seat_type, quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3
      FROM s_facts GROUP BY route_id, seat_type HAVING count(*) >= 10)
SELECT f.source_file, f.record_index, f.route_id, f.seat_type, f.fare, b.q1, b.q3
FROM s_facts f JOIN b USING (route_id, seat_type)
WHERE f.fare < b.q1 - 1.5 * (b.q3 - b.q1) OR f.fare > b.q3 + 1.5 * (b.q3 - b.q1)"""

OPERATOR_OCCUPANCY_SQL = f"""WITH {_S}, {_LATEST_REVENUE},
agg AS (SELECT operator_id, {_GROUP_SUMS} FROM s_facts GROUP BY operator_id),
rev AS (SELECT operator_id, CAST(sum(revenue) AS DOUBLE) AS rev FROM lrev GROUP BY operator_id)
SELECT o.operator_id, o.name, o.is_active, a.schedules, a.snapshots, {_GROUP_OUT},
       {sql_round('coalesce(rev.rev, 0)', 2)} AS revenue
FROM s_operators o JOIN agg a USING (operator_id) LEFT JOIN rev USING (operator_id)"""

ROUTES_PER_OPERATOR_SQL = f"""WITH {_S},
per_op AS (SELECT operator_id, count(DISTINCT route_id) AS routes, count(*) AS schedules,
                  count(*) FILTER (WHERE is_active) AS active_schedules FROM s_schedules GROUP BY operator_id)
SELECT o.operator_id, o.name, CAST(coalesce(p.routes, 0) AS BIGINT) AS routes,
       CAST(coalesce(p.schedules, 0) AS BIGINT) AS schedules,
       CAST(coalesce(p.active_schedules, 0) AS BIGINT) AS active_schedules
FROM s_operators o LEFT JOIN per_op p USING (operator_id)"""

ROUTES_RANKED_30D_SQL = f"""WITH {_S},
agg AS (SELECT route_id, count(*) AS snapshots, {sql_sums('occupancy_rate', 'rate')} FROM s_facts
        WHERE date >= DATE '2024-04-20' AND date < DATE '2024-05-20' GROUP BY route_id)
SELECT route_id, snapshots, {sql_mean_rounded('rate', 3)} AS average_occupancy_rate,
       CAST(rank() OVER (ORDER BY rate_s / rate_n DESC) AS INTEGER) AS rank
FROM agg"""

BOOKING_PACE_SQL = f"""WITH {_S},
seq AS (SELECT source_file, record_index, schedule_id, seat_type, occupied_seats, "timestamp",
               lag(occupied_seats) OVER w AS p_occ, lag("timestamp") OVER w AS p_ts,
               lag(source_file) OVER w AS p_file, lag(record_index) OVER w AS p_idx
        FROM s_occupancy
        WINDOW w AS (PARTITION BY schedule_id, seat_type ORDER BY "timestamp", source_file, record_index))
SELECT source_file, record_index, schedule_id, seat_type, CAST(occupied_seats - p_occ AS INTEGER) AS seats_change,
       (epoch_us("timestamp") - epoch_us(p_ts)) / 3600e6 AS hours_since_previous,
       p_file AS previous_source_file, p_idx AS previous_record_index
FROM seq WHERE p_file IS NOT NULL"""
