"""Demand-based fare pricing over whole tables of requests or snapshots.

Two formulas exist side by side, and both are kept:

* the **quote formula** (``quote_fares``), the one served to customers: base
  from the current fare, else the mean of the route's recent fares, else a
  flat per-km tariff; unrounded factors; bounds 0.9-2.0 x base; cents.
* the **model formula** (``model_prices``): a tapered per-km tariff, factors
  rounded to 3 places, bounds 0.7-2.5 x base and fares in multiples of 5.

Both are one projection over a requests frame that has been joined to the
route (one row per route) and to a history aggregate (one row per route and
seat type); no Python runs per row. ``now`` is a column (the request time,
or a fixed ``as_of``), never the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatflow.config import MODEL_TARIFF, QUOTE_TARIFF, SEAT_TYPES, ModelTariff, QuoteTariff
from seatflow.functions.numeric import py_round, round_to_step_even
from seatflow.functions.times import hours_between, instant_days_before, ts_lit
from seatflow.operators.analytics import history_points, latest_snapshot
from seatflow.operators.rules import failed, reasons
from seatflow.plans.stored import STORED_TABLES_SQL as _S
from seatflow.plans.stored import Stored


def fixed_text(x: Column, places: int) -> Column:
    """Python-style fixed-point text of a double, without thousands separators."""
    return F.regexp_replace(F.format_number(py_round(x, places), places), ",", "")


def percent_text(r: Column) -> Column:
    """The rate as a percentage with one decimal, such as '85.0%'."""
    return F.concat(fixed_text(r * F.lit(100.0), 1), F.lit("%"))


def _lit(x) -> Column:
    return F.lit(float(x))


# ------------------------------------------------------------------ validation


def request_reasons(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Requests with every reason they cannot be priced (empty when valid)."""
    known = routes.select("route_id").distinct().withColumn("_known", F.lit(True))
    rid, rate, fare = F.col("route_id"), F.col("current_occupancy_rate"), F.col("current_fare")
    joined = requests.join(known, "route_id", "left")
    return joined.withColumn(
        "reasons",
        reasons(
            invalid_route_id=rid.isNull() | (rid <= 0),
            route_not_found=(rid > 0) & F.col("_known").isNull(),
            invalid_seat_type=~F.coalesce(F.col("seat_type").isin(*SEAT_TYPES), F.lit(False)),
            invalid_occupancy_rate=rate.isNull() | F.isnan(rate) | (rate < 0) | (rate > 1),
            invalid_current_fare=fare.isNotNull() & (F.isnan(fare) | (fare <= 0)),
        ),
    ).drop("_known")


def invalid_quote_requests(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Requests that cannot be priced, with all reasons sorted."""
    return request_reasons(requests, routes).filter(F.size("reasons") > 0).select("request_id", "reasons")


def _with_route_and_history(
    requests: DataFrame, stored: Stored | None, depth: int, history: DataFrame | None = None, routes: DataFrame | None = None
) -> DataFrame:
    """Join each request to its route's distance and its history aggregate.

    Both are small (one row per route, and per route and seat type); a
    caller pricing many batches passes them precomputed.
    """
    routes = (routes if routes is not None else stored.routes).select("route_id", "distance_km")
    history = history if history is not None else history_points(stored, depth)
    return requests.join(routes, "route_id", "inner").join(history, ["route_id", "seat_type"], "left").withColumn(
        "history_points", F.coalesce(F.col("history_points"), F.lit(0))
    )


# ------------------------------------------------------------------ quote formula


def quote_prices(df: DataFrame, tariff: QuoteTariff = QUOTE_TARIFF) -> DataFrame:
    """Add the quote formula's unrounded results to priced requests.

    Needs ``distance_km``, ``seat_type``, ``current_occupancy_rate``,
    ``departure_time``, ``current_fare``, ``history_points``,
    ``history_mean_fare`` and ``now``. Adds ``base_fare``, ``fare``,
    ``adjustment``, ``confidence`` and ``reasoning``.
    """
    m = MODEL_TARIFF
    r, d, dep = F.col("current_occupancy_rate"), F.col("distance_km"), F.col("departure_time")
    seat, k, cur = F.col("seat_type"), F.col("history_points"), F.col("current_fare")
    flat = d * F.when(seat == "regular", _lit(tariff.regular_per_km)).otherwise(_lit(tariff.other_per_km))
    base = (
        F.when(cur.isNotNull() & (cur != 0), cur)
        .when(k > 0, F.col("history_mean_fare"))
        .otherwise(flat)
    )
    occupancy = (
        F.when(r > m.high_occupancy, _lit(1.0) + (r - _lit(m.high_occupancy)) * _lit(m.high_slope))
        .when(r < m.low_occupancy, _lit(1.0) - (_lit(m.low_occupancy) - r) * _lit(m.low_slope))
        .otherwise(_lit(1.0))
    )
    hour = F.hour(dep)
    hour_factor = (
        F.when(dep.isNull(), _lit(1.0))
        .when(hour.isin(*m.peak_hours), _lit(m.peak_factor))
        .when(hour.isin(*m.off_peak_hours), _lit(m.off_peak_factor))
        .otherwise(_lit(1.0))
    )
    h = hours_between(dep, F.col("now"))
    last_minute = dep.isNotNull() & (h < m.last_minute_hours)
    early = dep.isNotNull() & (h > m.early_hours)
    urgency = F.when(last_minute, _lit(m.last_minute_factor)).when(early, _lit(m.early_factor)).otherwise(_lit(1.0))
    long_sleeper = (d > m.long_sleeper_km) & (seat == "sleeper")
    demand = F.when(long_sleeper, urgency * _lit(m.long_sleeper_factor)).otherwise(urgency)
    occ_text = (
        F.when(r > m.high_occupancy, F.concat(F.lit("High occupancy ("), percent_text(r), F.lit(") increases demand")))
        .when(
            r < m.low_occupancy,
            F.concat(F.lit("Low occupancy ("), percent_text(r), F.lit(") suggests price reduction")),
        )
        .otherwise(F.concat(F.lit("Moderate occupancy ("), percent_text(r), F.lit(") maintains base pricing")))
    )
    reasoning = F.concat_ws(
        "; ",
        occ_text,
        F.when(dep.isNotNull() & hour.isin(*m.peak_hours), F.lit("Peak hour timing increases price")),
        F.when(dep.isNotNull() & hour.isin(*m.off_peak_hours), F.lit("Off-peak timing reduces price")),
        F.when(last_minute, F.lit("Last-minute booking premium applied")),
        F.when(early, F.lit("Early booking discount applied")),
        F.when(long_sleeper, F.lit("Long-distance sleeper premium")),
        F.when(k < tariff.limited_history_points, F.lit("Limited historical data reduces confidence")),
    )
    confidence = F.when(
        last_minute, F.least(_lit(tariff.base_confidence) + _lit(tariff.last_minute_bonus), _lit(1.0))
    ).otherwise(_lit(tariff.base_confidence))
    confidence = F.when(
        k < tariff.limited_history_points, confidence * _lit(tariff.limited_history_factor)
    ).otherwise(confidence)
    return (
        df.withColumn("base_fare", base)
        .withColumn("adjustment", occupancy * hour_factor * demand)
        .withColumn("_raw", F.col("base_fare") * F.col("adjustment"))
        .withColumn(
            "fare",
            F.greatest(
                F.col("base_fare") * _lit(tariff.min_multiplier),
                F.least(F.col("_raw"), F.col("base_fare") * _lit(tariff.max_multiplier)),
            ),
        )
        .withColumn("confidence", confidence)
        .withColumn("reasoning", reasoning)
        .withColumn("percentage", (F.col("fare") - F.col("base_fare")) / F.col("base_fare") * _lit(100.0))
        .drop("_raw")
    )


def priced_quotes(
    requests: DataFrame, stored: Stored | None, tariff: QuoteTariff = QUOTE_TARIFF, history=None, routes=None
) -> DataFrame:
    """Valid requests with the quote formula's unrounded results."""
    routes = routes if routes is not None else stored.routes
    valid = request_reasons(requests, routes).filter(F.size("reasons") == 0).drop("reasons")
    joined = _with_route_and_history(valid, stored, tariff.history_depth, history, routes).withColumn(
        "now", F.col("requested_at")
    )
    return quote_prices(joined, tariff)


def quote_fares(
    requests: DataFrame, stored: Stored | None, tariff: QuoteTariff = QUOTE_TARIFF, history=None, routes=None
) -> DataFrame:
    """The served quote for every valid request, rounded as published."""
    return published_quotes(priced_quotes(requests, stored, tariff, history, routes), tariff)


def published_quotes(priced: DataFrame, tariff: QuoteTariff = QUOTE_TARIFF) -> DataFrame:
    """Results of ``priced_quotes`` as customers see them: rounded."""
    return priced.select(
        "request_id",
        "route_id",
        "seat_type",
        "current_occupancy_rate",
        "current_fare",
        F.col("history_points").cast("int").alias("history_points"),
        py_round("fare", 2).alias("suggested_fare"),
        py_round("percentage", 1).alias("fare_adjustment_percentage"),
        py_round("confidence", 2).alias("confidence_score"),
        "reasoning",
        F.lit(tariff.model_version).alias("model_version"),
        F.col("requested_at").alias("calculation_timestamp"),
    )


def pricing_results(
    requests: DataFrame, stored: Stored | None, tariff: QuoteTariff = QUOTE_TARIFF, history=None, routes=None
) -> DataFrame:
    """Served quotes in the pricing-results layout, before any rounding."""
    return result_rows(priced_quotes(requests, stored, tariff, history, routes), tariff)


def result_rows(priced: DataFrame, tariff: QuoteTariff = QUOTE_TARIFF) -> DataFrame:
    """Results of ``priced_quotes`` in the pricing-results layout."""
    return priced.select(
        "request_id",
        F.lit(None).cast("long").alias("schedule_id"),
        "seat_type",
        "current_occupancy_rate",
        F.coalesce(F.col("current_fare"), F.col("base_fare")).alias("current_fare"),
        F.col("fare").alias("suggested_fare"),
        F.col("percentage").alias("fare_adjustment_percentage"),
        F.col("confidence").alias("confidence_score"),
        "reasoning",
        F.lit(tariff.model_version).alias("model_version"),
        F.col("requested_at").alias("calculation_timestamp"),
    )


def recorded_quotes(requests: DataFrame, stored: Stored) -> DataFrame:
    """Served quotes, unrounded, with the route and inputs they were made from."""
    return priced_quotes(requests, stored).select(
        "request_id",
        "route_id",
        "seat_type",
        F.col("fare").alias("suggested_fare"),
        F.col("confidence").alias("confidence_score"),
        F.col("requested_at").alias("calculation_timestamp"),
        F.struct(F.col("current_occupancy_rate").alias("occupancy_rate"), "departure_time").alias("input_parameters"),
    )


def pricing_history(recorded: DataFrame, as_of=None, days_back: int = 30, route_id=None) -> DataFrame:
    """Recorded quotes of the last days, of one route or of all, each once."""
    rows = recorded.filter(F.col("calculation_timestamp") >= instant_days_before(as_of, days_back))
    if route_id is not None:
        rows = rows.filter(F.col("route_id") == F.lit(int(route_id)))
    return rows.dropDuplicates(["request_id"])


# ------------------------------------------------------------------ model formula


def model_input_error(d: Column, seat: Column, r: Column) -> Column:
    """The first failing input rule of the model formula, else null."""
    return (
        F.when(failed(d <= 0) | d.isNull() | F.isnan(d), F.lit("Route distance must be positive"))
        .when(
            ~F.coalesce(seat.isin(*SEAT_TYPES), F.lit(False)),
            F.concat(F.lit("Invalid seat type: "), F.coalesce(seat, F.lit("None"))),
        )
        .when(r.isNull() | F.isnan(r) | (r < 0) | (r > 1), F.lit("Occupancy rate must be between 0 and 1"))
    )


def tapered_base_fare(d: Column, seat: Column, tariff: ModelTariff = MODEL_TARIFF) -> Column:
    """r2(d x (rate per km x taper)); the taper applies to the whole distance."""
    rate = F.lit(tariff.unknown_rate_per_km)
    for name in reversed(SEAT_TYPES):
        rate = F.when(seat == name, _lit(tariff.rate_per_km[name])).otherwise(rate)
    (short_km, short_k), (mid_km, mid_k), (_, long_k) = tariff.taper
    taper = F.when(d <= short_km, _lit(short_k)).when(d <= mid_km, _lit(mid_k)).otherwise(_lit(long_k))
    return py_round(d * (rate * taper), 2)


def occupancy_factor(r: Column, t: ModelTariff = MODEL_TARIFF) -> Column:
    """r3 of 1 + (r - 0.8) 2.5 at or above 0.8, 1 - (0.3 - r) 0.67 at or below 0.3, else 1."""
    return py_round(
        F.when(r >= t.high_occupancy, _lit(1.0) + (r - _lit(t.high_occupancy)) * _lit(t.high_slope))
        .when(r <= t.low_occupancy, _lit(1.0) - (_lit(t.low_occupancy) - r) * _lit(t.low_slope))
        .otherwise(_lit(1.0)),
        3,
    )


def time_factor(dep: Column, now: Column, t: ModelTariff = MODEL_TARIFF) -> Column:
    """r3(hour factor x urgency); 1 without a departure.

    Hour: peak 1.15, off-peak 0.9 (UTC hour of departure). Urgency: 1.2 when
    under 2 hours ahead (departed buses too), 0.95 when over 168 hours.
    """
    hour = F.hour(dep)
    hour_factor = (
        F.when(hour.isin(*t.peak_hours), _lit(t.peak_factor))
        .when(hour.isin(*t.off_peak_hours), _lit(t.off_peak_factor))
        .otherwise(_lit(1.0))
    )
    h = hours_between(dep, now)
    urgency = (
        F.when(h < t.last_minute_hours, _lit(t.last_minute_factor))
        .when(h > t.early_hours, _lit(t.early_factor))
        .otherwise(_lit(1.0))
    )
    return F.when(dep.isNull(), _lit(1.0)).otherwise(py_round(hour_factor * urgency, 3))


def route_factor(d: Column, seat: Column, t: ModelTariff = MODEL_TARIFF) -> Column:
    """1.1 for sleeper beyond 500 km, 0.95 for premium under 100 km, else 1."""
    return py_round(
        F.when((d > t.long_sleeper_km) & (seat == "sleeper"), _lit(1.0) * _lit(t.long_sleeper_factor))
        .when((d < t.short_premium_km) & (seat == "premium"), _lit(1.0) * _lit(t.short_premium_factor))
        .otherwise(_lit(1.0)),
        3,
    )


def constrain_fare(base: Column, raw: Column, t: ModelTariff = MODEL_TARIFF) -> Column:
    """Clamp to [0.7, 2.5] x base, then round to a multiple of 5, ties to even."""
    lo, hi = base * _lit(t.min_multiplier), base * _lit(t.max_multiplier)
    clamped = F.when(raw < lo, lo).when(raw > hi, hi).otherwise(raw)
    return round_to_step_even(clamped, t.rounding_step)


def confidence_score(history: Column, popularity: Column | None = None) -> Column:
    """r2(min(1, 0.7 + tier + 0.1 x popularity)); tiers 0.3/0.2/0.1 from 50/20/10
    history points; popularity defaults to 0.5."""
    pop = F.lit(0.5) if popularity is None else F.coalesce(popularity, F.lit(0.5))
    tier = (
        F.when(history >= 50, _lit(0.3))
        .when(history >= 20, _lit(0.2))
        .when(history >= 10, _lit(0.1))
        .otherwise(_lit(0.0))
    )
    return py_round(F.least(_lit(0.7) + tier + pop * _lit(0.1), _lit(1.0)), 2)


def model_prices(df: DataFrame, tariff: ModelTariff = MODEL_TARIFF) -> DataFrame:
    """Add the model formula's results to a frame of pricing inputs.

    Needs ``distance_km``, ``seat_type``, ``current_occupancy_rate``,
    ``departure_time``, ``current_fare``, ``history_points`` and ``now``;
    an optional ``route_popularity`` (0-1) raises the confidence score.
    Adds ``error`` and, for rows without one, ``base_fare``,
    ``suggested_fare``, ``fare_adjustment_percentage``, ``confidence_score``,
    ``model_version``, ``adjustment_factors`` and ``reasoning``.
    """
    t = tariff
    r, d, dep = F.col("current_occupancy_rate"), F.col("distance_km"), F.col("departure_time")
    seat, k, cur = F.col("seat_type"), F.col("history_points"), F.col("current_fare")
    error = model_input_error(d, seat, r)
    ok = error.isNull()
    base = F.when(cur.isNotNull() & ~F.isnan(cur) & (cur > 0), cur).otherwise(tapered_base_fare(d, seat, t))
    occupancy = occupancy_factor(r, t)
    time = time_factor(dep, F.col("now"), t)
    route = route_factor(d, seat, t)
    popularity = F.col("route_popularity") if "route_popularity" in df.columns else None
    confidence = confidence_score(k, popularity)
    hour = F.hour(dep)
    peak, off_peak = hour.isin(*t.peak_hours), hour.isin(*t.off_peak_hours)
    h = hours_between(dep, F.col("now"))
    last_minute, early = h < t.last_minute_hours, h > t.early_hours
    long_sleeper = (d > t.long_sleeper_km) & (seat == "sleeper")
    short_premium = (d < t.short_premium_km) & (seat == "premium")

    occ_text = (
        F.when(r >= t.high_occupancy, F.concat(F.lit("High occupancy ("), percent_text(r), F.lit(") increases demand")))
        .when(
            r <= t.low_occupancy,
            F.concat(F.lit("Low occupancy ("), percent_text(r), F.lit(") suggests price reduction")),
        )
        .otherwise(F.concat(F.lit("Moderate occupancy ("), percent_text(r), F.lit(") maintains base pricing")))
    )
    time_text = F.when(dep.isNull(), F.lit("No time information available")).otherwise(
        F.concat_ws(
            "; ",
            F.when(peak, F.lit("Peak hour timing increases price"))
            .when(off_peak, F.lit("Off-peak timing reduces price"))
            .otherwise(F.lit("Standard timing")),
            F.when(last_minute, F.lit("Last-minute booking premium")).when(early, F.lit("Early booking discount")),
        )
    )
    route_text = (
        F.when(long_sleeper, F.lit("Long-distance sleeper premium"))
        .when(short_premium, F.lit("Short-distance premium seat adjustment"))
        .otherwise(F.lit("Standard route pricing"))
    )

    staged = (
        df.withColumn("error", error)
        .withColumn("_base", base)
        .withColumn("_occ", occupancy)
        .withColumn("_time", time)
        .withColumn("_route", route)
        .withColumn("_total", F.col("_occ") * F.col("_time") * F.col("_route"))
        .withColumn("_raw", F.col("_base") * F.col("_total"))
        .withColumn("_min", F.col("_base") * _lit(t.min_multiplier))
        .withColumn("_max", F.col("_base") * _lit(t.max_multiplier))
        .withColumn(
            "_clamped",
            F.when(F.col("_raw") < F.col("_min"), F.col("_min"))
            .when(F.col("_raw") > F.col("_max"), F.col("_max"))
            .otherwise(F.col("_raw")),
        )
        .withColumn("_final", constrain_fare(F.col("_base"), F.col("_raw"), t))
    )
    constraint_text = F.concat_ws(
        "; ",
        F.when(
            F.col("_raw") < F.col("_min"),
            F.concat(F.lit("Applied minimum fare constraint ("), fixed_text(F.col("_min"), 2), F.lit(")")),
        ).when(
            F.col("_raw") > F.col("_max"),
            F.concat(F.lit("Applied maximum fare constraint ("), fixed_text(F.col("_max"), 2), F.lit(")")),
        ),
        F.when(F.col("_final") != F.col("_raw"), F.lit("Rounded to nearest 5")),
    )
    reasoning = F.concat_ws(
        "; ", occ_text, time_text, route_text, F.when(F.length(constraint_text) > 0, constraint_text)
    )
    pct = py_round((F.col("_final") - F.col("_base")) / F.col("_base") * _lit(100.0), 1)
    factors = F.struct(
        F.col("_occ").alias("occupancy"),
        F.col("_time").alias("time"),
        F.col("_route").alias("route"),
        F.col("_total").alias("total"),
    )
    return (
        staged.withColumn("base_fare", F.when(ok, F.col("_base")))
        .withColumn("suggested_fare", F.when(ok, F.col("_final")))
        .withColumn("fare_adjustment_percentage", F.when(ok, pct))
        .withColumn("confidence_score", F.when(ok, confidence))
        .withColumn("model_version", F.when(ok, F.lit(t.model_version)))
        .withColumn("adjustment_factors", F.when(ok, factors))
        .withColumn("reasoning", F.when(ok, reasoning))
        .drop("_base", "_occ", "_time", "_route", "_total", "_raw", "_min", "_max", "_clamped", "_final")
    )


MODEL_COLUMNS = [
    "request_id",
    "error",
    "suggested_fare",
    "base_fare",
    "fare_adjustment_percentage",
    "confidence_score",
    "model_version",
    "adjustment_factors",
]


def suggest_fares(requests: DataFrame, stored: Stored, tariff: ModelTariff = MODEL_TARIFF) -> DataFrame:
    """The model formula for every request on a stored route, with its error."""
    joined = _with_route_and_history(requests, stored, QUOTE_TARIFF.history_depth).withColumn(
        "now", F.col("requested_at")
    )
    return model_prices(joined, tariff)


def reprice_latest_snapshots(stored: Stored, as_of=None, tariff: ModelTariff = MODEL_TARIFF) -> DataFrame:
    """A model-formula fare for each schedule and seat type from its latest snapshot.

    Only schedules departing at or after ``as_of``; the snapshot's fare is
    the current fare and its rate the occupancy; ``now`` is ``as_of``.
    """
    now = ts_lit(as_of)
    latest = latest_snapshot(stored.occupancy).select(
        "schedule_id", "seat_type", F.col("occupancy_rate").alias("current_occupancy_rate"), F.col("fare").alias("current_fare")
    )
    sched = stored.schedules.filter(F.col("departure_time") >= now).select("schedule_id", "route_id", "departure_time")
    routes = stored.routes.select("route_id", "distance_km")
    history = history_points(stored, QUOTE_TARIFF.history_depth).select("route_id", "seat_type", "history_points")
    joined = (
        latest.join(sched, "schedule_id")
        .join(routes, "route_id")
        .join(history, ["route_id", "seat_type"], "left")
        .withColumn("history_points", F.coalesce(F.col("history_points"), F.lit(0)))
        .withColumn("now", now)
    )
    return (
        model_prices(joined, tariff)
        .filter(F.col("error").isNull())
        .select(
            "schedule_id",
            "seat_type",
            "route_id",
            "base_fare",
            "suggested_fare",
            "fare_adjustment_percentage",
            "confidence_score",
        )
    )


def formula_comparison(requests: DataFrame, stored: Stored) -> DataFrame:
    """Quote formula against model formula on the requests both can price."""
    quotes = priced_quotes(requests, stored).select(
        "request_id", py_round("fare", 2).alias("quote_fare"), F.col("base_fare").alias("_qbase")
    )
    model = (
        suggest_fares(requests, stored)
        .filter(F.col("error").isNull())
        .select("request_id", F.col("suggested_fare").alias("model_fare"), F.col("base_fare").alias("_mbase"))
    )
    side_q = F.signum(F.col("quote_fare") - F.col("_qbase"))
    side_m = F.signum(F.col("model_fare") - F.col("_mbase"))
    return quotes.join(model, "request_id").select(
        "request_id",
        "quote_fare",
        "model_fare",
        py_round(F.col("model_fare") - F.col("quote_fare"), 2).alias("difference"),
        (side_q == side_m).alias("same_direction"),
    )


# ------------------------------------------------------------------ SQL statements for tests
# DuckDB statements of the pricing jobs over the raw tables, with every
# literal a DOUBLE and the same evaluation order as the code above.

_D = "::DOUBLE"

_PRICING_INPUTS = f"""{_S},
hist_rows AS (SELECT route_id, seat_type, fare FROM s_facts
              QUALIFY row_number() OVER (PARTITION BY route_id, seat_type
                                         ORDER BY "timestamp" DESC, source_file DESC, record_index DESC) <= 50),
hist AS (SELECT route_id, seat_type, count(*) AS k,
                CAST(sum(CAST(CAST(fare AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) / count(*) AS m
         FROM hist_rows GROUP BY ALL),
req AS (SELECT q.request_id, q.route_id, q.seat_type, q.current_occupancy_rate AS r, q.current_fare,
               timezone('UTC', q.departure_time) AS dep, timezone('UTC', q.requested_at) AS now,
               r.distance_km AS d, coalesce(h.k, 0) AS k, h.m
        FROM quote_requests q JOIN s_routes r USING (route_id) LEFT JOIN hist h USING (route_id, seat_type)),
timed AS (SELECT *, hour(dep) AS hr, (epoch_us(dep) - epoch_us(now)) / 3600e6 AS hrs FROM req)"""

_QUOTES = f"""
valid AS (SELECT * FROM timed
          WHERE route_id > 0 AND seat_type IN ('regular', 'premium', 'sleeper')
            AND r IS NOT NULL AND NOT isnan(r) AND r >= 0 AND r <= 1
            AND (current_fare IS NULL OR (NOT isnan(current_fare) AND current_fare > 0))),
q1 AS (SELECT *,
         CASE WHEN current_fare IS NOT NULL AND current_fare <> 0 THEN current_fare WHEN k > 0 THEN m
              ELSE d * CASE WHEN seat_type = 'regular' THEN 2.5{_D} ELSE 3.5{_D} END END AS base,
         CASE WHEN r > 0.8{_D} THEN 1.0{_D} + (r - 0.8{_D}) * 2.5{_D}
              WHEN r < 0.3{_D} THEN 1.0{_D} - (0.3{_D} - r) * 0.67{_D} ELSE 1.0{_D} END AS o,
         CASE WHEN dep IS NULL THEN 1.0{_D} WHEN hr IN (7, 8, 9, 17, 18, 19) THEN 1.15{_D}
              WHEN hr IN (22, 23, 0, 1, 2, 3, 4, 5) THEN 0.9{_D} ELSE 1.0{_D} END AS hf,
         dep IS NOT NULL AND hrs < 2 AS last_minute, dep IS NOT NULL AND hrs > 168 AS early,
         d > 500 AND seat_type = 'sleeper' AS long_sleeper
       FROM valid),
q2 AS (SELECT *,
         CASE WHEN last_minute THEN 1.2{_D} WHEN early THEN 0.95{_D} ELSE 1.0{_D} END AS u FROM q1),
q3 AS (SELECT *, o * hf * CASE WHEN long_sleeper THEN u * 1.1{_D} ELSE u END AS adj FROM q2),
q4 AS (SELECT *, greatest(base * 0.9{_D}, least(base * adj, base * 2.0{_D})) AS fare,
              CASE WHEN last_minute THEN least(0.8{_D} + 0.1{_D}, 1.0{_D}) ELSE 0.8{_D} END
                * CASE WHEN k < 10 THEN 0.8{_D} ELSE 1.0{_D} END AS conf,
              concat_ws('; ',
                CASE WHEN r > 0.8{_D} THEN 'High occupancy (' || printf('%.1f', r * 100.0{_D}) || '%) increases demand'
                     WHEN r < 0.3{_D} THEN 'Low occupancy (' || printf('%.1f', r * 100.0{_D}) || '%) suggests price reduction'
                     ELSE 'Moderate occupancy (' || printf('%.1f', r * 100.0{_D}) || '%) maintains base pricing' END,
                CASE WHEN dep IS NOT NULL AND hr IN (7, 8, 9, 17, 18, 19) THEN 'Peak hour timing increases price' END,
                CASE WHEN dep IS NOT NULL AND hr IN (22, 23, 0, 1, 2, 3, 4, 5) THEN 'Off-peak timing reduces price' END,
                CASE WHEN last_minute THEN 'Last-minute booking premium applied' END,
                CASE WHEN early THEN 'Early booking discount applied' END,
                CASE WHEN long_sleeper THEN 'Long-distance sleeper premium' END,
                CASE WHEN k < 10 THEN 'Limited historical data reduces confidence' END) AS reasoning
       FROM q3),
quotes AS (SELECT *, (fare - base) / base * 100.0{_D} AS pct FROM q4)"""

_MODEL = f"""
m0 AS (SELECT *,
         CASE WHEN d IS NULL OR isnan(d) OR d <= 0 THEN 'Route distance must be positive'
              WHEN seat_type IS NULL OR seat_type NOT IN ('regular', 'premium', 'sleeper')
                THEN 'Invalid seat type: ' || coalesce(seat_type, 'None')
              WHEN r IS NULL OR isnan(r) OR r < 0 OR r > 1 THEN 'Occupancy rate must be between 0 and 1' END AS error
       FROM timed),
m1 AS (SELECT *,
         CASE WHEN current_fare IS NOT NULL AND NOT isnan(current_fare) AND current_fare > 0 THEN current_fare
              ELSE CAST(printf('%.2f', d * (CASE seat_type WHEN 'premium' THEN 3.5{_D} WHEN 'sleeper' THEN 4.0{_D}
                                                          ELSE 2.5{_D} END
                                            * CASE WHEN d <= 200 THEN 1.0{_D} WHEN d <= 400 THEN 0.9{_D}
                                                   ELSE 0.8{_D} END)) AS DOUBLE) END AS mbase,
         CAST(printf('%.3f', CASE WHEN r >= 0.8{_D} THEN 1.0{_D} + (r - 0.8{_D}) * 2.5{_D}
                                  WHEN r <= 0.3{_D} THEN 1.0{_D} - (0.3{_D} - r) * 0.67{_D}
                                  ELSE 1.0{_D} END) AS DOUBLE) AS mocc,
         CASE WHEN dep IS NULL THEN 1.0{_D}
              ELSE CAST(printf('%.3f',
                     CASE WHEN hr IN (7, 8, 9, 17, 18, 19) THEN 1.15{_D} WHEN hr IN (22, 23, 0, 1, 2, 3, 4, 5) THEN 0.9{_D}
                          ELSE 1.0{_D} END
                     * CASE WHEN hrs < 2 THEN 1.2{_D} WHEN hrs > 168 THEN 0.95{_D} ELSE 1.0{_D} END) AS DOUBLE) END AS mtime,
         CAST(printf('%.3f', CASE WHEN d > 500 AND seat_type = 'sleeper' THEN 1.0{_D} * 1.1{_D}
                                  WHEN d < 100 AND seat_type = 'premium' THEN 1.0{_D} * 0.95{_D}
                                  ELSE 1.0{_D} END) AS DOUBLE) AS mroute,
         CASE WHEN k >= 50 THEN 0.3{_D} WHEN k >= 20 THEN 0.2{_D} WHEN k >= 10 THEN 0.1{_D} ELSE 0.0{_D} END AS tier
       FROM m0),
m2 AS (SELECT *, mocc * mtime * mroute AS mtotal FROM m1),
m3 AS (SELECT *, mbase * mtotal AS mraw, mbase * 0.7{_D} AS mmin, mbase * 2.5{_D} AS mmax FROM m2),
m4 AS (SELECT *, CASE WHEN mraw < mmin THEN mmin WHEN mraw > mmax THEN mmax ELSE mraw END AS mclamped FROM m3),
model AS (SELECT *, round_even(mclamped / 5.0{_D}, 0) * 5.0{_D} AS mfinal FROM m4)"""

INVALID_QUOTE_REQUESTS_SQL = f"""WITH {_S},
tagged AS (
  SELECT q.request_id, list_sort(list_filter([
      CASE WHEN q.route_id IS NULL OR q.route_id <= 0 THEN 'invalid_route_id' END,
      CASE WHEN q.route_id > 0 AND r.route_id IS NULL THEN 'route_not_found' END,
      CASE WHEN q.seat_type IS NULL OR q.seat_type NOT IN ('regular', 'premium', 'sleeper') THEN 'invalid_seat_type' END,
      CASE WHEN q.current_occupancy_rate IS NULL OR isnan(q.current_occupancy_rate)
                OR q.current_occupancy_rate < 0 OR q.current_occupancy_rate > 1 THEN 'invalid_occupancy_rate' END,
      CASE WHEN q.current_fare IS NOT NULL AND (isnan(q.current_fare) OR q.current_fare <= 0)
           THEN 'invalid_current_fare' END], lambda x: x IS NOT NULL)) AS reasons
  FROM quote_requests q LEFT JOIN s_routes r ON q.route_id = r.route_id)
SELECT request_id, reasons FROM tagged WHERE len(reasons) > 0"""

QUOTE_FARES_SQL = f"""WITH {_PRICING_INPUTS}, {_QUOTES}
SELECT request_id, route_id, seat_type, r AS current_occupancy_rate, current_fare,
       CAST(k AS INTEGER) AS history_points, CAST(printf('%.2f', fare) AS DOUBLE) AS suggested_fare,
       CAST(printf('%.1f', pct) AS DOUBLE) AS fare_adjustment_percentage,
       CAST(printf('%.2f', conf) AS DOUBLE) AS confidence_score, reasoning, 'heuristic_v1' AS model_version,
       now AS calculation_timestamp
FROM quotes"""

RECORD_QUOTES_SQL = f"""WITH {_PRICING_INPUTS}, {_QUOTES}
SELECT request_id, CAST(NULL AS BIGINT) AS schedule_id, seat_type, r AS current_occupancy_rate,
       coalesce(current_fare, base) AS current_fare, fare AS suggested_fare, pct AS fare_adjustment_percentage,
       conf AS confidence_score, reasoning, 'heuristic_v1' AS model_version, now AS calculation_timestamp
FROM quotes"""

PRICING_HISTORY_SQL = f"""WITH {_PRICING_INPUTS}, {_QUOTES}
SELECT request_id, route_id, seat_type, fare AS suggested_fare, conf AS confidence_score, now AS calculation_timestamp,
       struct_pack(occupancy_rate := r, departure_time := dep) AS input_parameters
FROM quotes WHERE now >= TIMESTAMP '2024-05-20 00:00:00' - INTERVAL 30 DAY"""

SUGGEST_FARES_SQL = f"""WITH {_PRICING_INPUTS}, {_MODEL}
SELECT request_id, error,
       CASE WHEN error IS NULL THEN mfinal END AS suggested_fare,
       CASE WHEN error IS NULL THEN mbase END AS base_fare,
       CASE WHEN error IS NULL THEN CAST(printf('%.1f', (mfinal - mbase) / mbase * 100.0{_D}) AS DOUBLE) END
         AS fare_adjustment_percentage,
       CASE WHEN error IS NULL THEN CAST(printf('%.2f', least(0.7{_D} + tier + 0.5{_D} * 0.1{_D}, 1.0{_D})) AS DOUBLE) END
         AS confidence_score,
       CASE WHEN error IS NULL THEN 'heuristic_v1' END AS model_version,
       CASE WHEN error IS NULL THEN struct_pack(occupancy := mocc, "time" := mtime, route := mroute, total := mtotal) END
         AS adjustment_factors
FROM model"""

REPRICE_LATEST_SNAPSHOTS_SQL = f"""WITH {_S},
hist_rows AS (SELECT route_id, seat_type FROM s_facts
              QUALIFY row_number() OVER (PARTITION BY route_id, seat_type
                                         ORDER BY "timestamp" DESC, source_file DESC, record_index DESC) <= 50),
hist AS (SELECT route_id, seat_type, count(*) AS k FROM hist_rows GROUP BY ALL),
latest AS (SELECT * FROM s_occupancy
           QUALIFY row_number() OVER (PARTITION BY schedule_id, seat_type
                                      ORDER BY "timestamp" DESC, source_file DESC, record_index DESC) = 1),
timed AS (SELECT l.schedule_id, l.seat_type, s.route_id, l.occupancy_rate AS r, l.fare AS current_fare,
                 s.departure_time AS dep, TIMESTAMP '2024-05-20 00:00:00' AS now, rt.distance_km AS d,
                 coalesce(h.k, 0) AS k, hour(s.departure_time) AS hr,
                 (epoch_us(s.departure_time) - epoch_us(TIMESTAMP '2024-05-20 00:00:00')) / 3600e6 AS hrs
          FROM latest l JOIN s_schedules s USING (schedule_id) JOIN s_routes rt ON rt.route_id = s.route_id
          LEFT JOIN hist h ON h.route_id = s.route_id AND h.seat_type = l.seat_type
          WHERE s.departure_time >= TIMESTAMP '2024-05-20 00:00:00'), {_MODEL}
SELECT schedule_id, seat_type, route_id, mbase AS base_fare, mfinal AS suggested_fare,
       CAST(printf('%.1f', (mfinal - mbase) / mbase * 100.0{_D}) AS DOUBLE) AS fare_adjustment_percentage,
       CAST(printf('%.2f', least(0.7{_D} + tier + 0.5{_D} * 0.1{_D}, 1.0{_D})) AS DOUBLE) AS confidence_score
FROM model WHERE error IS NULL"""

FORMULA_COMPARISON_SQL = f"""WITH {_PRICING_INPUTS}, {_QUOTES}, {_MODEL}
SELECT q.request_id, CAST(printf('%.2f', q.fare) AS DOUBLE) AS quote_fare, m.mfinal AS model_fare,
       CAST(printf('%.2f', m.mfinal - CAST(printf('%.2f', q.fare) AS DOUBLE)) AS DOUBLE) AS difference,
       sign(CAST(printf('%.2f', q.fare) AS DOUBLE) - q.base) = sign(m.mfinal - m.mbase) AS same_direction
FROM quotes q JOIN model m USING (request_id) WHERE m.error IS NULL"""
