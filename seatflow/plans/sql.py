"""Spark SQL access: the stored tables, two views and two route functions.

``register_sql`` makes the stored tables visible as temporary views
(``routes``, ``operators``, ``schedules``, ``occupancy``), adds the views
``schedule_occupancy_summary`` and ``data_quality_metrics``, and defines

* ``calculate_route_popularity(route_id, days_back DEFAULT 30)``: the mean
  rate of the route's snapshots loaded since midnight ``days_back`` days
  before ``as_of``, capped at 1, as decimal(5,3); 0.5 when none loaded;
* ``get_route_statistics(route_id, days_back DEFAULT 7)``: a one-row table
  of the route's active schedules on or after that date and their snapshots.

Both are SQL functions, so a call per route (``LATERAL`` for the table
function) is decorrelated by the optimizer into one join and aggregation
over all routes, not run once per route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatflow.config import as_of_text
from seatflow.plans.stored_sql import sql_mean_rounded, sql_sums
from seatflow.operators.lookups import schedule_occupancy_summary
from seatflow.operators.quality import data_quality_metrics
from seatflow.plans.stored import STORED_TABLES_SQL, Stored

POPULARITY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION calculate_route_popularity(p_route_id BIGINT, days_back INT DEFAULT 30)
RETURNS DECIMAL(5, 3)
RETURN (
  SELECT CAST(CASE WHEN count(*) = 0 THEN 0.5
                   WHEN count(o.occupancy_rate) = 0 THEN 0
                   ELSE round(least(CAST(1 AS DECIMAL(38, 18)),
                                    sum(CAST(o.occupancy_rate AS DECIMAL(38, 18))) / count(o.occupancy_rate)), 3)
              END AS DECIMAL(5, 3))
  FROM occupancy o JOIN schedules s ON o.schedule_id = s.schedule_id
  WHERE s.route_id = p_route_id
    AND o.landed_at >= CAST(date_sub(DATE '{today}', days_back) AS TIMESTAMP)
)
"""

STATISTICS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION get_route_statistics(p_route_id BIGINT, days_back INT DEFAULT 7)
RETURNS TABLE (total_schedules BIGINT, avg_occupancy_rate DECIMAL(5, 3), avg_fare DECIMAL(10, 2),
               total_seats_available BIGINT, total_seats_occupied BIGINT)
RETURN
  SELECT CAST(count(DISTINCT s.schedule_id) AS BIGINT),
         coalesce(CAST(round(sum(CAST(o.occupancy_rate AS DECIMAL(38, 18))) / count(o.occupancy_rate), 3)
                       AS DECIMAL(5, 3)), CAST(0 AS DECIMAL(5, 3))),
         coalesce(CAST(round(sum(CAST(o.fare AS DECIMAL(38, 18))) / count(o.fare), 2) AS DECIMAL(10, 2)),
                  CAST(0 AS DECIMAL(10, 2))),
         CAST(coalesce(sum(o.total_seats), 0) AS BIGINT),
         CAST(coalesce(sum(o.occupied_seats), 0) AS BIGINT)
  FROM schedules s LEFT JOIN occupancy o ON o.schedule_id = s.schedule_id
  WHERE s.route_id = p_route_id AND s.is_active AND s.date >= date_sub(DATE '{today}', days_back)
"""

ALL_ROUTES_QUERY = """
SELECT r.route_id, calculate_route_popularity(r.route_id) AS popularity, st.*
FROM routes r, LATERAL get_route_statistics(r.route_id) st
"""


def register_sql(spark: SparkSession, stored: Stored, quality_log: DataFrame, as_of=None) -> None:
    """Expose the stored tables, both views and both functions to SQL users."""
    stored.routes.createOrReplaceTempView("routes")
    stored.operators.createOrReplaceTempView("operators")
    stored.schedules.createOrReplaceTempView("schedules")
    stored.occupancy.createOrReplaceTempView("occupancy")
    quality_log.createOrReplaceTempView("data_quality_log")
    schedule_occupancy_summary(stored).createOrReplaceTempView("schedule_occupancy_summary")
    data_quality_metrics(quality_log).createOrReplaceTempView("data_quality_metrics")
    today = as_of_text(as_of)[:10]
    spark.sql(POPULARITY_FUNCTION.format(today=today))
    spark.sql(STATISTICS_FUNCTION.format(today=today))


def route_functions_for_all_routes(spark: SparkSession) -> DataFrame:
    """Both functions, with their defaults, for every stored route."""
    return spark.sql(ALL_ROUTES_QUERY)



# ------------------------------------------------------------------ SQL statements for tests
# DuckDB statement of both functions called with defaults for every route,
# over the raw tables as views.

SQL_ROUTE_FUNCTIONS_SQL = f"""WITH {STORED_TABLES_SQL},
pop AS (SELECT route_id, count(*) AS n, {sql_sums('occupancy_rate', 'prate')} FROM s_facts
        WHERE landed_at >= TIMESTAMP '2024-04-20 00:00:00' GROUP BY route_id),
win AS (SELECT schedule_id, route_id FROM s_schedules WHERE is_active AND date >= DATE '2024-05-13'),
st AS (SELECT w.route_id, count(DISTINCT w.schedule_id) AS n, {sql_sums('o.occupancy_rate', 'rate')},
              {sql_sums('o.fare', 'fare')}, sum(o.total_seats) AS seats, sum(o.occupied_seats) AS occ
       FROM win w LEFT JOIN s_occupancy o USING (schedule_id) GROUP BY w.route_id)
SELECT r.route_id,
       CAST(CASE WHEN p.n IS NULL THEN 0.5 WHEN p.prate_n = 0 THEN 0
                 ELSE least(1.0, {sql_mean_rounded('p.prate', 3, False)}) END AS DECIMAL(5, 3)) AS popularity,
       CAST(coalesce(st.n, 0) AS BIGINT) AS total_schedules,
       CAST(coalesce({sql_mean_rounded('st.rate', 3, False)}, 0) AS DECIMAL(5, 3)) AS avg_occupancy_rate,
       CAST(coalesce({sql_mean_rounded('st.fare', 2, False)}, 0) AS DECIMAL(10, 2)) AS avg_fare,
       CAST(coalesce(st.seats, 0) AS BIGINT) AS total_seats_available,
       CAST(coalesce(st.occ, 0) AS BIGINT) AS total_seats_occupied
FROM s_routes r LEFT JOIN pop p USING (route_id) LEFT JOIN st USING (route_id)"""
