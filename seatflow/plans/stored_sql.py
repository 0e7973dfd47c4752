"""DuckDB text that states the stored tables independently of the Spark code.

Tests compare each job with a plain SQL statement of it; the raw tables are
visible as views under their own names. ``STORED_TABLES_SQL`` holds the CTEs
s_routes, s_operators, s_schedules, s_occupancy and s_facts (without WITH).
"""

from __future__ import annotations

from seatflow.config import as_of_text


# Rounding in DuckDB: r3(x) of a single double is printf('%.3f', x), which
# rounds the exact binary value with ties to even. A mean rounded to even is
# computed from the exact sum of the binary values in units of 2**-62, one
# rounded half-up from a decimal sum; both by remainder tests.


def sql_round(expr: str, places: int) -> str:
    return f"CAST(printf('%.{places}f', {expr}) AS DOUBLE)"


def sql_decimal(col: str) -> str:
    return f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(38, 18))"


def sql_sums(col: str, name: str) -> str:
    """Exact sums, decimal and in binary units, and count of a column: ``name_s``, ``name_u``, ``name_n``."""
    x = f"CAST({col} AS DOUBLE)"
    units = f"CAST(floor({x}) AS HUGEINT) * {2**62} + CAST(floor(({x} - floor({x})) * {2**62}) AS HUGEINT)"
    return f"sum({sql_decimal(col)}) AS {name}_s, sum({units}) AS {name}_u, count({col}) AS {name}_n"


def sql_mean_rounded(name: str, places: int, ties_even: bool = True) -> str:
    """Round sum/count exactly to ``places`` from ``name_s`` and ``name_n``."""
    s, n, k = f"{name}_s", f"{name}_n", 10**places
    if ties_even:
        size = f"(greatest({n}, 1)::HUGEINT * {2**62})"
        scaled = f"(CAST({name}_u AS HUGEINT) * {k})"
        digits, twice = f"({scaled} // {size})", f"(2 * ({scaled} % {size}))"
        up = f"CASE WHEN {twice} > {size} OR ({twice} = {size} AND {digits} % 2 = 1) THEN 1 ELSE 0 END"
        return f"(CASE WHEN {n} > 0 THEN CAST({digits} + {up} AS DOUBLE) / {k} END)"
    q0 = f"CAST(floor(CAST({s} AS DOUBLE) * {k} / {n}) AS HUGEINT)"
    d0 = f"({s} * {k} - {q0} * {n})"
    q1 = f"(CASE WHEN {d0} < 0 THEN {q0} - 1 WHEN {d0} >= {n} THEN {q0} + 1 ELSE {q0} END)"
    d1 = f"({s} * {k} - {q1} * {n})"
    return (
        f"(CASE WHEN {n} > 0 THEN CAST({q1} + CASE WHEN 2 * {d1} > {n} THEN 1 "
        f"WHEN 2 * {d1} = {n} THEN 1 ELSE 0 END AS DOUBLE) / {k} END)"
    )



_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def sql_feed_time(col: str) -> str:
    """DuckDB expression: ISO feed text to a naive UTC timestamp, else null."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{_TIME_PATTERN}') THEN timezone('UTC', TRY_CAST("
        f"CASE WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {col} ELSE {col} || 'Z' END"
        f" AS TIMESTAMPTZ)) END"
    )


def stored_tables_sql(as_of=None) -> str:
    """CTEs s_routes, s_operators, s_schedules, s_occupancy (without WITH)."""
    t = f"TIMESTAMP '{as_of_text(as_of)}'"
    return f"""
r_ordered AS (SELECT *, row_number() OVER () AS rn FROM routes),
s_routes AS (
  SELECT route_id, origin, destination, distance_km, {t} AS created_at, CAST(NULL AS TIMESTAMP) AS updated_at
  FROM r_ordered
  WHERE route_id IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
    AND length(origin) BETWEEN 1 AND 100 AND length(destination) BETWEEN 1 AND 100
    AND distance_km IS NOT NULL AND NOT isnan(distance_km) AND distance_km > 0
  QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY rn) = 1),
o_ordered AS (SELECT *, row_number() OVER () AS rn FROM operators),
s_operators AS (
  SELECT operator_id, name, contact_email, phone AS contact_phone, TRUE AS is_active,
         {t} AS created_at, {t} AS updated_at
  FROM o_ordered
  WHERE operator_id IS NOT NULL AND name IS NOT NULL AND length(name) BETWEEN 1 AND 100
    AND coalesce(length(contact_email) <= 100, TRUE) AND coalesce(length(phone) <= 20, TRUE)
  QUALIFY row_number() OVER (PARTITION BY operator_id ORDER BY rn) = 1),
sched_pos AS (
  SELECT source_file, record_index, timezone('UTC', landed_at) AS landed_at, schedule_id, route_id, operator_id,
         {sql_feed_time('departure_time')} AS departure_time,
         {sql_feed_time('arrival_time')} AS arrival_time,
         CASE WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(date AS DATE) END AS date
  FROM schedules
  QUALIFY row_number() OVER (PARTITION BY source_file, record_index) = 1),
s_schedules AS (
  SELECT schedule_id, route_id, operator_id, departure_time, arrival_time, date, source_file,
         TRUE AS is_active, {t} AS created_at, {t} AS updated_at, record_index, landed_at
  FROM sched_pos
  WHERE schedule_id IS NOT NULL AND route_id IS NOT NULL AND operator_id IS NOT NULL
    AND departure_time IS NOT NULL AND arrival_time IS NOT NULL AND arrival_time > departure_time
    AND route_id IN (SELECT route_id FROM s_routes)
    AND operator_id IN (SELECT operator_id FROM s_operators)
  QUALIFY row_number() OVER (PARTITION BY schedule_id ORDER BY source_file, record_index) = 1),
occ_pos AS (
  SELECT source_file, record_index, timezone('UTC', landed_at) AS landed_at, schedule_id, seat_type, total_seats,
         occupied_seats AS raw_occupied_seats,
         CASE WHEN occupied_seats > total_seats THEN total_seats ELSE occupied_seats END AS occupied_seats,
         fare, {sql_feed_time('"timestamp"')} AS ts
  FROM occupancy
  QUALIFY row_number() OVER (PARTITION BY source_file, record_index) = 1),
s_occupancy AS (
  SELECT source_file, record_index, schedule_id,
         CASE WHEN seat_type IN ('regular', 'premium', 'sleeper') THEN seat_type ELSE 'regular' END AS seat_type,
         total_seats, occupied_seats,
         CAST(round(CAST(CAST(fare AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS fare,
         CAST(occupied_seats AS DOUBLE) / total_seats AS occupancy_rate,
         ts AS "timestamp", {t} AS created_at, landed_at
  FROM occ_pos
  WHERE fare IS NOT NULL AND NOT isnan(fare) AND fare > 1 AND fare < 100000
    AND schedule_id IS NOT NULL AND seat_type IS NOT NULL AND total_seats IS NOT NULL
    AND occupied_seats IS NOT NULL AND ts IS NOT NULL AND total_seats > 0 AND occupied_seats >= 0
    AND schedule_id IN (SELECT schedule_id FROM s_schedules)),
s_facts AS (
  SELECT o.*, s.route_id, s.operator_id, s.departure_time, s.date, s.is_active AS schedule_active
  FROM s_occupancy o JOIN s_schedules s USING (schedule_id))"""


STORED_TABLES_SQL = stored_tables_sql()

LOAD_ROUTES_SQL = f"""WITH {STORED_TABLES_SQL}
SELECT route_id, origin, destination, distance_km, created_at, updated_at FROM s_routes"""

LOAD_OPERATORS_SQL = f"""WITH {STORED_TABLES_SQL}
SELECT operator_id, name, contact_email, contact_phone, is_active, created_at, updated_at FROM s_operators"""

INGEST_SCHEDULES_SQL = f"""WITH {STORED_TABLES_SQL}
SELECT schedule_id, route_id, operator_id, departure_time, arrival_time, date, source_file, is_active,
       created_at, updated_at
FROM s_schedules"""

QUARANTINE_SCHEDULES_SQL = f"""WITH {STORED_TABLES_SQL},
tagged AS (
  SELECT p.source_file, p.record_index, p.schedule_id, list_sort(list_filter([
      CASE WHEN p.schedule_id IS NULL OR p.route_id IS NULL OR p.operator_id IS NULL THEN 'missing_id' END,
      CASE WHEN p.departure_time IS NULL OR p.arrival_time IS NULL THEN 'bad_time' END,
      CASE WHEN p.arrival_time <= p.departure_time THEN 'arrival_not_after_departure' END,
      CASE WHEN p.route_id IS NOT NULL AND p.route_id NOT IN (SELECT route_id FROM s_routes) THEN 'unknown_route' END,
      CASE WHEN p.operator_id IS NOT NULL AND p.operator_id NOT IN (SELECT operator_id FROM s_operators)
           THEN 'unknown_operator' END], lambda x: x IS NOT NULL)) AS reasons
  FROM sched_pos p)
SELECT source_file, record_index, schedule_id,
       CASE WHEN len(reasons) = 0 THEN ['duplicate_key'] ELSE reasons END AS reasons
FROM tagged t
WHERE NOT EXISTS (SELECT 1 FROM s_schedules s WHERE s.source_file = t.source_file AND s.record_index = t.record_index)"""

QUARANTINE_OCCUPANCY_SQL = f"""WITH {STORED_TABLES_SQL},
tagged AS (
  SELECT source_file, record_index, schedule_id, list_sort(list_filter([
      CASE WHEN fare IS NULL OR isnan(fare) OR fare <= 1 OR fare >= 100000 THEN 'invalid_fare' END,
      CASE WHEN schedule_id IS NULL OR seat_type IS NULL OR total_seats IS NULL OR occupied_seats IS NULL
                OR ts IS NULL THEN 'incomplete' END,
      CASE WHEN total_seats <= 0 OR occupied_seats < 0 THEN 'invalid_seats' END,
      CASE WHEN schedule_id IS NOT NULL AND schedule_id NOT IN (SELECT schedule_id FROM s_schedules)
           THEN 'unknown_schedule' END], lambda x: x IS NOT NULL)) AS reasons
  FROM occ_pos)
SELECT source_file, record_index, schedule_id, reasons FROM tagged WHERE len(reasons) > 0"""
