"""Judging prices after the fact, each with only what was known at its time.

``pricing_backtest`` prices every past sale with the model formula.
``quotes_at_request_time`` quotes each request from the snapshots that had
landed when it was asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatflow.config import QUOTE_TARIFF, QuoteTariff
from seatflow.functions.numeric import decimal_sum, py_round
from seatflow.operators.analytics import with_previous_snapshot
from seatflow.operators.pricing import _D, _MODEL, _PRICING_INPUTS, _QUOTES, model_prices, quote_prices, request_reasons
from seatflow.plans.stored import STORED_TABLES_SQL as _S
from seatflow.plans.stored import Stored, facts


def pricing_backtest(stored: Stored) -> DataFrame:
    """Per route: what its sold seats earned, and what they would have earned at the model's fares.

    The seats sold between two snapshots of a schedule and seat type count at
    the fare of the earlier one, and are priced from its occupancy and time.
    The same seats are taken as sold at either fare; seats given back count as
    none sold.
    """
    sales = with_previous_snapshot(stored.occupancy, ["occupied_seats", "occupancy_rate", "fare"]).select(
        "schedule_id",
        "seat_type",
        F.greatest(F.col("occupied_seats") - F.col("_p.occupied_seats"), F.lit(0)).cast("long").alias("seats"),
        F.col("_p.occupancy_rate").alias("current_occupancy_rate"),
        F.col("_p.fare").alias("current_fare"),
        F.col("_p.timestamp").alias("now"),
        F.lit(0).alias("history_points"),
    )
    trips = stored.schedules.select("schedule_id", "route_id", "departure_time").join(
        stored.routes.select("route_id", "distance_km"), "route_id"
    )
    priced = model_prices(sales.join(trips, "schedule_id"))
    charged, suggested = F.col("charged_revenue"), F.col("suggested_revenue")
    return (
        priced.groupBy("route_id")
        .agg(
            F.sum("seats").alias("seats_sold"),
            decimal_sum(F.col("seats") * F.col("current_fare")).cast("double").alias("charged_revenue"),
            decimal_sum(F.col("seats") * F.col("suggested_fare")).cast("double").alias("suggested_revenue"),
        )
        .withColumn("change_percentage", F.when(charged != 0, (suggested - charged) / charged * F.lit(100.0)))
    )


class NewestSnapshots:
    """The newest snapshots of those added so far, with the sum of their fares in cents."""

    def __init__(self, depth: int) -> None:
        self.depth, self.rows, self.cents = depth, [], 0

    def add(self, row: tuple) -> None:
        """Add (timestamp, source_file, record_index, cents)."""
        self.cents += row[3]
        if len(self.rows) < self.depth:
            heappush(self.rows, row)
        else:
            self.cents -= heappushpop(self.rows, row)[3]

    def at(self, snapshots: pa.Table, moments: list[int]) -> Iterator[int]:
        """Add snapshots in landing order, and yield each moment once those landed by then are in."""
        rows = snapshots.sort_by("landed").select(["landed", *SNAPSHOT]).to_pydict()
        waiting = zip(*rows.values(), strict=True)
        following = next(waiting, None)
        for moment in moments:
            while following and following[0] <= moment:
                self.add(following[1:])
                following = next(waiting, None)
            yield moment


SNAPSHOT = ["timestamp", "source_file", "record_index", "cents"]
_SNAPSHOT_DDL = "timestamp bigint, source_file string, record_index int, cents bigint"


def history_at_requests(requests: DataFrame, snapshots: DataFrame, depth: int) -> DataFrame:
    """Per request: how many snapshots its history has, and their mean fare.

    The history is the ``depth`` newest snapshots of the request's route and
    seat type that had landed by ``requested_at``. Time is cut into hours of
    landing. For each route and seat type, the newest snapshots of each hour
    are enough to know the history at the start of every later one; from there
    the requests of an hour only meet the snapshots of that hour. So a busy
    route is spread over as many tasks as it has hours, and no request is
    joined to all snapshots before it.
    """
    keys, hour = ["route_id", "seat_type"], 3_600_000_000
    asked = requests.select("request_id", *keys, F.unix_micros("requested_at").alias("asked"))
    asked = asked.withColumn("hour", F.floor(F.col("asked") / hour))
    rows = snapshots.select(
        *keys,
        F.unix_micros("landed_at").alias("landed"),
        F.unix_micros("timestamp").alias("timestamp"),
        "source_file",
        "record_index",
        F.round(F.col("fare") * 100).cast("long").alias("cents"),
    ).withColumn("hour", F.floor(F.col("landed") / hour))

    order = Window.partitionBy(*keys, "hour").orderBy(*(F.desc(c) for c in SNAPSHOT))
    newest = rows.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= depth).select(*keys, F.col("hour").alias("landed"), *SNAPSHOT)

    def carry(key: tuple, found: pa.Table, hours: pa.Table) -> pa.Table:
        history, out = NewestSnapshots(depth), []
        for at in history.at(found, [h - 1 for h in sorted(hours.column("hour").to_pylist())]):
            out += [(*(k.as_py() for k in key), at + 1, None, *x) for x in history.rows]
        return table(out, carried)

    def answer(_: tuple, found: pa.Table, asking: pa.Table) -> pa.Table:
        history, asking = NewestSnapshots(depth), asking.sort_by("asked")
        ids, out = asking.column("request_id").to_pylist(), []
        for i, _ in enumerate(history.at(found, asking.column("asked").to_pylist())):
            n = len(history.rows)
            out.append((ids[i], n, history.cents / 100 / n if n else None))
        return table(out, answered)

    def table(out: list[tuple], schema: pa.Schema) -> pa.Table:
        columns = zip(*out, strict=True) if out else [[] for _ in schema]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    carried = pa.schema([("route_id", pa.int64()), ("seat_type", pa.string()), ("hour", pa.int64()), ("landed", pa.int64()), ("timestamp", pa.int64()), ("source_file", pa.string()), ("record_index", pa.int32()), ("cents", pa.int64())])
    answered = pa.schema([("request_id", pa.int64()), ("history_points", pa.int32()), ("history_mean_fare", pa.float64())])
    hours = asked.select(*keys, "hour").distinct()
    earlier = newest.groupBy(*keys).cogroup(hours.groupBy(*keys)).applyInArrow(carry, f"route_id bigint, seat_type string, hour bigint, landed bigint, {_SNAPSHOT_DDL}")
    within = rows.join(hours, [*keys, "hour"], "left_semi")
    # What was known before the hour has no landing time of its own and comes first.
    known = earlier.withColumn("landed", F.lit(0).cast("long")).unionByName(within)
    return known.groupBy(*keys, "hour").cogroup(asked.groupBy(*keys, "hour")).applyInArrow(
        answer, "request_id bigint, history_points int, history_mean_fare double"
    )


def quotes_at_request_time(requests: DataFrame, stored: Stored, tariff: QuoteTariff = QUOTE_TARIFF) -> DataFrame:
    """The served quote for every valid request, from the history that had landed when it was asked."""
    valid = request_reasons(requests, stored.routes).filter(F.size("reasons") == 0).drop("reasons")
    history = history_at_requests(valid, facts(stored), tariff.history_depth)
    joined = (
        valid.join(stored.routes.select("route_id", "distance_km"), "route_id")
        .join(history, "request_id")
        .withColumn("now", F.col("requested_at"))
    )
    return quote_prices(joined, tariff).select(
        "request_id",
        "route_id",
        "seat_type",
        "history_points",
        F.col("history_mean_fare").alias("history_fare"),
        py_round("fare", 2).alias("suggested_fare"),
        py_round("percentage", 1).alias("fare_adjustment_percentage"),
        py_round("confidence", 2).alias("confidence_score"),
    )


# ------------------------------------------------------------------ SQL statements for tests

PRICING_BACKTEST_SQL = f"""WITH {_S},
seq AS (SELECT schedule_id, seat_type, occupied_seats, lag(occupied_seats) OVER w AS p_occ,
               lag(occupancy_rate) OVER w AS r, lag(fare) OVER w AS current_fare, lag("timestamp") OVER w AS now
        FROM s_occupancy
        WINDOW w AS (PARTITION BY schedule_id, seat_type ORDER BY "timestamp", source_file, record_index)),
timed AS (SELECT q.*, greatest(occupied_seats - p_occ, 0) AS seats, s.route_id, s.departure_time AS dep,
                 rt.distance_km AS d, 0 AS k, hour(s.departure_time) AS hr,
                 (epoch_us(s.departure_time) - epoch_us(now)) / 3600e6 AS hrs
          FROM seq q JOIN s_schedules s USING (schedule_id) JOIN s_routes rt ON rt.route_id = s.route_id
          WHERE now IS NOT NULL), {_MODEL},
per_route AS (SELECT route_id, sum(seats) AS seats, CAST(sum(CAST(seats * current_fare AS DECIMAL(38, 6))) AS DOUBLE) AS charged,
                     CAST(sum(CAST(seats * mfinal AS DECIMAL(38, 6))) AS DOUBLE) AS suggested
              FROM model GROUP BY route_id)
SELECT route_id, CAST(seats AS BIGINT) AS seats_sold, charged AS charged_revenue, suggested AS suggested_revenue,
       CASE WHEN charged <> 0 THEN (suggested - charged) / charged * 100.0{_D} END AS change_percentage
FROM per_route"""

_HISTORY_THEN = """
landed AS (SELECT q.request_id, f.fare
           FROM quote_requests q JOIN s_facts f ON f.route_id = q.route_id AND f.seat_type = q.seat_type
                AND f.landed_at <= timezone('UTC', q.requested_at)
           QUALIFY row_number() OVER (PARTITION BY q.request_id
                                      ORDER BY f."timestamp" DESC, f.source_file DESC, f.record_index DESC) <= 50),
then_known AS (SELECT request_id, count(*) AS k, CAST(sum(CAST(fare AS DECIMAL(38, 2))) AS DOUBLE) / count(*) AS m
               FROM landed GROUP BY request_id),
timed AS (SELECT t.* REPLACE (coalesce(h.k, 0) AS k, h.m AS m) FROM timed_now t LEFT JOIN then_known h USING (request_id))"""

QUOTES_AT_REQUEST_TIME_SQL = f"""WITH {_PRICING_INPUTS.replace("timed AS", "timed_now AS")}, {_HISTORY_THEN}, {_QUOTES}
SELECT request_id, route_id, seat_type, CAST(k AS INTEGER) AS history_points, m AS history_fare,
       CAST(printf('%.2f', fare) AS DOUBLE) AS suggested_fare,
       CAST(printf('%.1f', pct) AS DOUBLE) AS fare_adjustment_percentage,
       CAST(printf('%.2f', conf) AS DOUBLE) AS confidence_score
FROM quotes"""
