"""Data-quality checks and reports.

Rule counts come from the same tagged records as the loads (one pass of
``count_if`` per feed), the issue log reports are grouped aggregations, and
feed diagnostics (late files, repeated deliveries, republished schedules,
orphaned keys) are aggregations or anti joins over file positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatflow.config import as_of_text
from seatflow.functions.numeric import decimal_sum, py_round
from seatflow.functions.times import hours_between, instant_days_before, parse_feed_time, ts_lit
from seatflow.operators.ingest import (
    POSITION,
    distinct_positions,
    fare_out_of_range,
    parse_occupancy,
    parse_schedules,
)
from seatflow.operators.rules import failed
from seatflow.plans.stored import STORED_TABLES_SQL as _S
from seatflow.plans.stored import Stored, sql_feed_time

# The three batch rules, their issue texts ({n} is the count) and detail tags.
BATCH_ISSUES = (
    ("invalid_schedule", "{n} records had invalid data", "schedule_validation"),
    ("invalid_fare", "{n} records with fares outside valid range", "fare_validation"),
    ("impossible_occupancy", "{n} records with occupied > total seats", "occupancy_validation"),
)

ISSUE_LOG_COLUMNS = [
    "issue_type",
    "description",
    "details",
    "affected_rows",
    "severity",
    "resolved",
    "record_id",
    "source_file",
    "action_taken",
    "detected_at",
]


def overbooked_flag() -> Column:
    """Passes the fare rule, and occupied > total with both present."""
    return ~fare_out_of_range("fare") & failed(F.col("raw_occupied_seats") > F.col("total_seats"))


def _issue_rows(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot one column per issue type into rows with their texts; drop zeros."""
    types = [t for t, _, _ in BATCH_ISSUES if t in counts.columns]
    long = counts.unpivot(keys, types, "issue_type", "n").filter(F.col("n") > 0)
    description = F.lit(None).cast("string")
    details = F.lit(None).cast("string")
    for t, text, tag in BATCH_ISSUES:
        head, tail = text.split("{n}")
        description = F.when(F.col("issue_type") == t, F.concat(F.lit(head), F.col("n").cast("string"), F.lit(tail))).otherwise(description)
        details = F.when(F.col("issue_type") == t, F.lit(tag)).otherwise(details)
    return long.withColumn("description", description).withColumn("details", details)


def batch_quality_issues(raw_schedules: DataFrame, raw_occupancy: DataFrame, as_of=None) -> DataFrame:
    """One log row per batch rule with a non-zero count of failing records."""
    sched = parse_schedules(raw_schedules).agg(F.count_if(invalid_schedule_flag_col()).alias("invalid_schedule"))
    occ = parse_occupancy(raw_occupancy).agg(
        F.count_if(fare_out_of_range("fare")).alias("invalid_fare"),
        F.count_if(overbooked_flag()).alias("impossible_occupancy"),
    )
    counts = sched.crossJoin(occ).withColumn("_k", F.lit(1))
    stamp = ts_lit(as_of)
    batch_id = "batch_" + as_of_text(as_of)[:19].replace("-", "").replace(":", "").replace(" ", "_")
    return _issue_rows(counts, ["_k"]).select(
        "issue_type",
        "description",
        "details",
        F.col("n").cast("long").alias("affected_rows"),
        F.lit("medium").alias("severity"),
        F.lit(False).alias("resolved"),
        F.lit(batch_id).alias("record_id"),
        F.lit("etl_job").alias("source_file"),
        F.lit("logged").alias("action_taken"),
        stamp.alias("detected_at"),
    )


def invalid_schedule_flag_col() -> Column:
    """Column form of the invalid_schedule rule over parsed schedule records."""
    dep, arr = F.col("departure_time"), F.col("arrival_time")
    return (
        F.col("schedule_id").isNull()
        | F.col("route_id").isNull()
        | F.col("operator_id").isNull()
        | dep.isNull()
        | arr.isNull()
        | failed(arr <= dep)
    )


def file_quality_issues(raw_schedules: DataFrame, raw_occupancy: DataFrame) -> DataFrame:
    """Batch rule counts per landed feed file, one row per (file, failing rule).

    ``detected_at`` is the file's landing time, so re-judging a file gives
    the same rows and a replayed file adds nothing new to a keyed log.
    """
    return parsed_file_issues(parse_schedules(raw_schedules), parse_occupancy(raw_occupancy))


def parsed_file_issues(schedules: DataFrame, occupancy: DataFrame) -> DataFrame:
    """``file_quality_issues`` of records that are parsed already."""
    sched = (
        schedules
        .groupBy("source_file")
        .agg(F.max("landed_at").alias("detected_at"), F.count_if(invalid_schedule_flag_col()).alias("invalid_schedule"))
    )
    occ = (
        occupancy
        .groupBy("source_file")
        .agg(
            F.max("landed_at").alias("detected_at"),
            F.count_if(fare_out_of_range("fare")).alias("invalid_fare"),
            F.count_if(overbooked_flag()).alias("impossible_occupancy"),
        )
    )
    rows = _issue_rows(sched, ["source_file", "detected_at"]).unionByName(
        _issue_rows(occ, ["source_file", "detected_at"])
    )
    return rows.select(
        "source_file",
        "issue_type",
        F.col("n").cast("long").alias("affected_rows"),
        "description",
        "details",
        "detected_at",
    )


# ------------------------------------------------------------------ issue log reports


def _window_counts(log: DataFrame, occupancy: DataFrame, as_of, days_back: int):
    since = instant_days_before(as_of, days_back)
    issues = log.filter(F.col("detected_at") >= since)
    n = occupancy.filter(F.col("landed_at") >= since).agg(F.count(F.lit(1)).alias("N"))
    return issues, n


def quality_issue_summary(log: DataFrame, occupancy: DataFrame, as_of=None, days_back: int = 7) -> DataFrame:
    """Per issue type in the window, a count and a severity against N snapshots."""
    issues, n = _window_counts(log, occupancy, as_of, days_back)
    counted = issues.groupBy("issue_type").agg(F.count(F.lit(1)).cast("long").alias("issue_count"))
    c, big_n = F.col("issue_count"), F.col("N")
    severity = (
        F.when(c > F.lit(0.1) * big_n, F.lit("high")).when(c > F.lit(0.05) * big_n, F.lit("medium")).otherwise(F.lit("low"))
    )
    return counted.crossJoin(n).select(
        "issue_type",
        "issue_count",
        severity.alias("severity"),
        F.concat(F.lit("Issues of type "), F.col("issue_type"), F.lit(" found in data")).alias("description"),
    )


def quality_report(log: DataFrame, occupancy: DataFrame, as_of=None, days_back: int = 7) -> DataFrame:
    """One report row: processed, invalid, valid, score and per-type issues."""
    if not 1 <= int(days_back) <= 30:
        raise ValueError("days_back must be between 1 and 30")
    issues, n = _window_counts(log, occupancy, as_of, days_back)
    total_i = issues.agg(F.count(F.lit(1)).alias("I"))
    summary = quality_issue_summary(log, occupancy, as_of, days_back).agg(
        F.sort_array(F.collect_list(F.struct("issue_type", "issue_count", "severity", "description"))).alias("issues")
    )
    big_n, i = F.col("N"), F.col("I")
    score = F.when(big_n == 0, F.lit(1.0)).otherwise(
        py_round(F.greatest(F.lit(0.0), F.lit(1.0) - i / big_n), 3)
    )
    return n.crossJoin(total_i).crossJoin(summary).select(
        big_n.cast("long").alias("total_records_processed"),
        i.cast("long").alias("invalid_records"),
        (big_n - i).cast("long").alias("valid_records"),
        score.alias("quality_score"),
        "issues",
    )


def data_quality_metrics(log: DataFrame) -> DataFrame:
    """Daily counts per issue type and their share of the day, newest day first.

    The share is a window over the aggregated (day, type) rows, partitioned
    by day, so it never sees raw log rows.
    """
    daily = log.groupBy(F.to_date("detected_at").alias("report_date"), "issue_type").agg(
        F.count(F.lit(1)).cast("long").alias("issue_count")
    )
    day_total = F.sum("issue_count").over(Window.partitionBy("report_date"))
    return daily.select(
        "report_date",
        "issue_type",
        "issue_count",
        (F.col("issue_count") * 100 / day_total).alias("percentage_of_daily_issues"),
    ).orderBy(F.col("report_date").desc(), F.col("issue_count").desc(), F.col("issue_type"))


def unresolved_issue_backlog(log: DataFrame, as_of=None) -> DataFrame:
    """Issues open at ``as_of`` per type and logged severity, with the oldest's age."""
    now = ts_lit(as_of)
    open_at = (F.col("detected_at") <= now) & (
        ~F.col("resolved") | F.col("resolved_at").isNull() | (F.col("resolved_at") > now)
    )
    return (
        log.filter(open_at)
        .groupBy("issue_type", "severity")
        .agg(F.count(F.lit(1)).cast("long").alias("open_issues"), F.min("detected_at").alias("oldest_detected_at"))
        .withColumn("max_age_hours", hours_between(now, F.col("oldest_detected_at")))
    )


def issue_resolution_times(log: DataFrame) -> DataFrame:
    """Resolution times per issue type, and resolutions recorded inconsistently."""
    resolved = log.filter(F.col("resolved"))
    span = F.unix_micros("resolved_at") - F.unix_micros("detected_at")
    good = F.col("resolved_at").isNotNull() & (F.col("resolved_at") >= F.col("detected_at"))
    us_per_hour = F.lit(3_600_000_000.0)
    return resolved.groupBy("issue_type").agg(
        F.count_if(good).cast("long").alias("resolved_count"),
        (F.try_divide(decimal_sum(F.when(good, span), 0), F.count_if(good).cast("decimal(20,0)")).cast("double") / us_per_hour).alias("mean_hours"),
        (F.max(F.when(good, span)) / us_per_hour).alias("max_hours"),
        F.count_if(~good).cast("long").alias("inconsistent"),
    )


# ------------------------------------------------------------------ feed diagnostics


def file_quality_scorecard(raw_occupancy: DataFrame, tagged_occupancy: DataFrame) -> DataFrame:
    """Per occupancy file: records, repeats, stored, each reject reason, overbooked."""
    def has(reason: str) -> Column:
        return F.count_if(F.array_contains("reasons", reason)).cast("long").alias(reason)

    per_file = tagged_occupancy.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_if(F.size("reasons") == 0).cast("long").alias("stored"),
        has("invalid_fare"),
        has("incomplete"),
        has("invalid_seats"),
        has("unknown_schedule"),
        F.count_if(overbooked_flag()).cast("long").alias("overbooked"),
    )
    rows = raw_occupancy.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"))
    return per_file.join(rows, "source_file").select(
        "source_file",
        "landed_at",
        "records",
        (F.col("_rows") - F.col("records")).cast("long").alias("redelivered"),
        "stored",
        "invalid_fare",
        "incomplete",
        "invalid_seats",
        "unknown_schedule",
        "overbooked",
    )


def late_arrivals(raw_occupancy: DataFrame, lateness_hours: float = 48) -> DataFrame:
    """Occupancy files with snapshots that landed over ``lateness_hours`` after they were taken."""
    delay = hours_between("landed_at", "_ts")
    return (
        distinct_positions(raw_occupancy)
        .select("source_file", "landed_at", parse_feed_time("timestamp").alias("_ts"))
        .filter(F.col("_ts").isNotNull() & (delay > F.lit(float(lateness_hours))))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).cast("long").alias("late_records"), F.max(delay).alias("max_delay_hours"))
    )


def duplicate_deliveries(raw_schedules: DataFrame, raw_occupancy: DataFrame) -> DataFrame:
    """Per feed and file, positions delivered more than once and the extra rows."""
    def per_feed(df: DataFrame, feed: str) -> DataFrame:
        return (
            df.groupBy(*POSITION)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .groupBy("source_file")
            .agg(
                F.count(F.lit(1)).cast("long").alias("repeated_positions"),
                F.sum(F.col("_n") - 1).cast("long").alias("extra_rows"),
            )
            .select(F.lit(feed).alias("feed"), "source_file", "repeated_positions", "extra_rows")
        )

    return per_feed(raw_schedules, "schedules").unionByName(per_feed(raw_occupancy, "occupancy"))


def republished_schedules(raw_schedules: DataFrame) -> DataFrame:
    """Schedules sent in more than one file: file count, first file, moved departure."""
    return (
        raw_schedules.filter(F.col("schedule_id").isNotNull())
        .select("schedule_id", "source_file", parse_feed_time("departure_time").alias("_dep"))
        .groupBy("schedule_id")
        .agg(
            F.count_distinct("source_file").cast("long").alias("files"),
            F.min("source_file").alias("first_file"),
            (F.count_distinct("_dep") > 1).alias("departure_changed"),
        )
        .filter(F.col("files") > 1)
    )


def occupancy_before_schedule(stored: Stored) -> DataFrame:
    """Stored snapshots whose schedule's stored record landed after them."""
    sched = stored.schedules.select("schedule_id", F.col("landed_at").alias("schedule_landed_at"))
    return (
        stored.occupancy.select("source_file", "record_index", "schedule_id", F.col("landed_at").alias("occupancy_landed_at"))
        .join(sched, "schedule_id")
        .filter(F.col("schedule_landed_at") > F.col("occupancy_landed_at"))
        .select("source_file", "record_index", "schedule_id", "occupancy_landed_at", "schedule_landed_at")
    )


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose non-null ``key`` has no parent; null keys pass."""
    parent_key = parent_key or key
    parents = parent.select(F.col(parent_key).alias(key)).distinct()
    return child.filter(F.col(key).isNotNull()).join(parents, key, "left_anti")


def orphan_records(raw_schedules: DataFrame, raw_occupancy: DataFrame, stored: Stored) -> DataFrame:
    """Feed records (distinct positions) whose foreign keys point to no stored parent."""
    sched = distinct_positions(raw_schedules).select(*POSITION, "route_id", "operator_id")
    occ = distinct_positions(raw_occupancy).select(*POSITION, "schedule_id")

    def tag(df: DataFrame, child: str, column: str) -> DataFrame:
        return df.select(
            F.lit(child).alias("child"),
            "source_file",
            "record_index",
            F.lit(column).alias("fk_column"),
            F.col(column).cast("long").alias("fk_value"),
        )

    return (
        tag(orphan_rows(sched, stored.routes, "route_id"), "schedules", "route_id")
        .unionByName(tag(orphan_rows(sched, stored.operators, "operator_id"), "schedules", "operator_id"))
        .unionByName(tag(orphan_rows(occ, stored.schedules, "schedule_id"), "occupancy", "schedule_id"))
    )


def operator_feed_quality(tagged_schedules: DataFrame, stored: Stored, tagged_occupancy: DataFrame) -> DataFrame:
    """Per stored operator: its schedule records and snapshots, stored and set aside.

    Schedule records are the file positions naming the operator, with the
    count failing each record rule; snapshots are those of the operator's
    stored schedules, stored or rejected by the occupancy rules. Every count
    is a partial aggregation per operator over tagged records.
    """
    def has(reason: str) -> Column:
        return F.count_if(F.array_contains("reasons", reason)).cast("long").alias(reason)

    sched = (
        tagged_schedules.filter(F.col("operator_id").isNotNull())
        .groupBy("operator_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("schedule_records"),
            has("missing_id"),
            has("bad_time"),
            has("arrival_not_after_departure"),
            has("unknown_route"),
        )
    )
    stored_sched = stored.schedules.groupBy("operator_id").agg(F.count(F.lit(1)).cast("long").alias("schedules_stored"))
    owner = stored.schedules.select("schedule_id", "operator_id")
    snaps = (
        tagged_occupancy.filter(F.col("schedule_id").isNotNull())
        .join(owner, "schedule_id")
        .groupBy("operator_id")
        .agg(
            F.count_if(F.size("reasons") == 0).cast("long").alias("snapshots_stored"),
            F.count_if(F.size("reasons") > 0).cast("long").alias("snapshots_rejected"),
        )
    )
    z = F.lit(0).cast("long")
    counts = [
        "schedule_records",
        "schedules_stored",
        "missing_id",
        "bad_time",
        "arrival_not_after_departure",
        "unknown_route",
        "snapshots_stored",
        "snapshots_rejected",
    ]
    return (
        stored.operators.select("operator_id", "name")
        .join(sched, "operator_id", "left")
        .join(stored_sched, "operator_id", "left")
        .join(snaps, "operator_id", "left")
        .select("operator_id", "name", *[F.coalesce(F.col(c), z).alias(c) for c in counts])
    )


def quality_dimension_scores(
    raw_schedules: DataFrame,
    raw_occupancy: DataFrame,
    log: DataFrame,
    stored: Stored,
    lateness_hours: float = 48,
    rate_tolerance: float = 0.01,
) -> DataFrame:
    """Completeness, accuracy, consistency and timeliness of the loaded feeds,
    and statistical outlier counts, as (dimension, checked, passed, score) rows.

    * completeness: occupancy records with schedule, seat type, both counts and
      a parseable time; schedule records with all ids and both times.
    * accuracy: occupancy records inside the fare range with sane seat counts.
    * consistency: records whose producer occupancy rate matches occupied/total
      within ``rate_tolerance``, and schedules whose arrival follows departure.
    * timeliness: records landed within ``lateness_hours`` of their snapshot.
    * fare_outliers / rate_outliers: stored snapshots outside the IQR fences
      of their route and seat type, and rates more than 3 standard deviations
      from their route's mean; ``passed`` counts the non-outliers.
    * issue_resolution: logged issues resolved consistently.
    """
    occ = distinct_positions(raw_occupancy).select(
        "schedule_id",
        "seat_type",
        "total_seats",
        "occupied_seats",
        "fare",
        "occupancy_rate",
        "landed_at",
        parse_feed_time("timestamp").alias("_ts"),
    )
    sched = parse_schedules(raw_schedules)
    total, occupied = F.col("total_seats"), F.col("occupied_seats")
    complete = (
        F.col("schedule_id").isNotNull()
        & F.col("seat_type").isNotNull()
        & total.isNotNull()
        & occupied.isNotNull()
        & F.col("_ts").isNotNull()
    )
    accurate = ~fare_out_of_range("fare") & failed((total > 0) & (occupied >= 0) & (occupied <= total))
    rate_known = F.col("occupancy_rate").isNotNull() & ~F.isnan("occupancy_rate") & failed(total > 0) & occupied.isNotNull()
    consistent_rate = F.abs(F.col("occupancy_rate") - occupied / total) <= F.lit(rate_tolerance)
    timely = hours_between("landed_at", "_ts") <= F.lit(float(lateness_hours))
    occ_scores = occ.agg(
        F.count(F.lit(1)).alias("occ_n"),
        F.count_if(complete).alias("occ_complete"),
        F.count_if(accurate).alias("occ_accurate"),
        F.count_if(rate_known).alias("rate_n"),
        F.count_if(rate_known & consistent_rate).alias("rate_ok"),
        F.count_if(F.col("_ts").isNotNull()).alias("timed_n"),
        F.count_if(F.col("_ts").isNotNull() & timely).alias("timely"),
    )
    sched_complete = (
        F.col("schedule_id").isNotNull()
        & F.col("route_id").isNotNull()
        & F.col("operator_id").isNotNull()
        & F.col("departure_time").isNotNull()
        & F.col("arrival_time").isNotNull()
    )
    sched_scores = sched.agg(
        F.count(F.lit(1)).alias("sched_n"),
        F.count_if(sched_complete).alias("sched_complete"),
        F.count_if(F.col("departure_time").isNotNull() & F.col("arrival_time").isNotNull()).alias("sched_timed"),
        F.count_if(F.col("arrival_time") > F.col("departure_time")).alias("sched_ordered"),
    )
    from seatflow.operators.analytics import fare_outliers
    from seatflow.plans.stored import facts

    f = facts(stored)
    fare_out = fare_outliers(stored).agg(F.count(F.lit(1)).alias("fare_outliers"))
    route_stats = f.groupBy("route_id").agg(F.avg("occupancy_rate").alias("_m"), F.stddev_samp("occupancy_rate").alias("_sd"))
    rate_out = (
        f.join(route_stats, "route_id")
        .agg(
            F.count(F.lit(1)).alias("snap_n"),
            F.count_if(failed(F.abs(F.col("occupancy_rate") - F.col("_m")) > F.lit(3.0) * F.col("_sd"))).alias("rate_outliers"),
        )
    )
    resolved = log.filter(F.col("resolved")).agg(
        F.count(F.lit(1)).alias("res_n"),
        F.count_if(F.col("resolved_at").isNotNull() & (F.col("resolved_at") >= F.col("detected_at"))).alias("res_ok"),
    )
    one = occ_scores.crossJoin(sched_scores).crossJoin(fare_out).crossJoin(rate_out).crossJoin(resolved)

    def row(name: str, checked: Column, passed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("dimension"),
            checked.cast("long").alias("records_checked"),
            passed.cast("long").alias("records_passed"),
            F.when(checked > 0, passed / checked).otherwise(F.lit(1.0)).alias("score"),
        )

    c = F.col
    rows = F.array(
        row("completeness", c("occ_n") + c("sched_n"), c("occ_complete") + c("sched_complete")),
        row("accuracy", c("occ_n"), c("occ_accurate")),
        row("consistency", c("rate_n") + c("sched_timed"), c("rate_ok") + c("sched_ordered")),
        row("timeliness", c("timed_n"), c("timely")),
        row("fare_outliers", c("snap_n"), c("snap_n") - c("fare_outliers")),
        row("rate_outliers", c("snap_n"), c("snap_n") - c("rate_outliers")),
        row("issue_resolution", c("res_n"), c("res_ok")),
    )
    return one.select(F.inline(rows))


# ------------------------------------------------------------------ SQL statements for tests
# DuckDB statements of the reports above over the raw tables as views.

_LOG = """log AS (SELECT * REPLACE (timezone('UTC', detected_at) AS detected_at,
                                  timezone('UTC', resolved_at) AS resolved_at) FROM quality_log)"""

BATCH_QUALITY_ISSUES_SQL = f"""WITH {_S},
counts AS (
  SELECT 'invalid_schedule' AS issue_type, count(*) AS n, '{{n}} records had invalid data' AS d,
         'schedule_validation' AS details
  FROM sched_pos
  WHERE schedule_id IS NULL OR route_id IS NULL OR operator_id IS NULL OR departure_time IS NULL
        OR arrival_time IS NULL OR arrival_time <= departure_time
  UNION ALL
  SELECT 'invalid_fare', count(*), '{{n}} records with fares outside valid range', 'fare_validation'
  FROM occ_pos WHERE fare IS NULL OR isnan(fare) OR fare <= 1 OR fare >= 100000
  UNION ALL
  SELECT 'impossible_occupancy', count(*), '{{n}} records with occupied > total seats', 'occupancy_validation'
  FROM occ_pos
  WHERE NOT (fare IS NULL OR isnan(fare) OR fare <= 1 OR fare >= 100000) AND raw_occupied_seats > total_seats)
SELECT issue_type, replace(d, '{{n}}', CAST(n AS VARCHAR)) AS description, details, n AS affected_rows,
       'medium' AS severity, FALSE AS resolved, 'batch_20240520_000000' AS record_id, 'etl_job' AS source_file,
       'logged' AS action_taken, TIMESTAMP '2024-05-20 00:00:00' AS detected_at
FROM counts WHERE n > 0"""

_SUMMARY = f"""{_LOG},
win AS (SELECT * FROM log WHERE detected_at >= TIMESTAMP '2024-05-13 00:00:00'),
big_n AS (SELECT count(*) AS n FROM s_occupancy WHERE landed_at >= TIMESTAMP '2024-05-13 00:00:00'),
summary AS (
  SELECT issue_type, count(*) AS issue_count,
         CASE WHEN count(*) > 0.1 * (SELECT n FROM big_n) THEN 'high'
              WHEN count(*) > 0.05 * (SELECT n FROM big_n) THEN 'medium' ELSE 'low' END AS severity,
         'Issues of type ' || issue_type || ' found in data' AS description
  FROM win GROUP BY issue_type)"""

QUALITY_ISSUE_SUMMARY_SQL = f"""WITH {_S}, {_SUMMARY}
SELECT issue_type, issue_count, severity, description FROM summary"""

QUALITY_REPORT_SQL = f"""WITH {_S}, {_SUMMARY}
SELECT n AS total_records_processed, (SELECT count(*) FROM win) AS invalid_records,
       n - (SELECT count(*) FROM win) AS valid_records,
       CASE WHEN n = 0 THEN 1.0
            ELSE CAST(printf('%.3f', greatest(0.0, 1.0 - (SELECT count(*) FROM win) / n)) AS DOUBLE) END
         AS quality_score,
       (SELECT list(struct_pack(issue_type := issue_type, issue_count := issue_count, severity := severity,
                                description := description) ORDER BY issue_type) FROM summary) AS issues
FROM big_n"""

DATA_QUALITY_METRICS_SQL = f"""WITH {_LOG},
daily AS (SELECT CAST(detected_at AS DATE) AS report_date, issue_type, count(*) AS issue_count FROM log GROUP BY ALL)
SELECT report_date, issue_type, issue_count,
       issue_count * 100 / sum(issue_count) OVER (PARTITION BY report_date) AS percentage_of_daily_issues
FROM daily ORDER BY report_date DESC, issue_count DESC, issue_type"""

UNRESOLVED_ISSUE_BACKLOG_SQL = f"""WITH {_LOG}
SELECT issue_type, severity, count(*) AS open_issues, min(detected_at) AS oldest_detected_at,
       (epoch_us(TIMESTAMP '2024-05-20 00:00:00') - epoch_us(min(detected_at))) / 3600e6 AS max_age_hours
FROM log
WHERE detected_at <= TIMESTAMP '2024-05-20 00:00:00'
  AND (NOT resolved OR resolved_at IS NULL OR resolved_at > TIMESTAMP '2024-05-20 00:00:00')
GROUP BY issue_type, severity"""

ISSUE_RESOLUTION_TIMES_SQL = f"""WITH {_LOG},
r AS (SELECT issue_type, resolved_at IS NOT NULL AND resolved_at >= detected_at AS good,
             epoch_us(resolved_at) - epoch_us(detected_at) AS us FROM log WHERE resolved)
SELECT issue_type, count(*) FILTER (WHERE good) AS resolved_count,
       avg(us) FILTER (WHERE good) / 3600e6 AS mean_hours, max(us) FILTER (WHERE good) / 3600e6 AS max_hours,
       count(*) FILTER (WHERE NOT good) AS inconsistent
FROM r GROUP BY issue_type"""

FILE_QUALITY_SCORECARD_SQL = f"""WITH {_S},
tagged AS (
  SELECT *, fare IS NULL OR isnan(fare) OR fare <= 1 OR fare >= 100000 AS bad_fare,
         schedule_id IS NULL OR seat_type IS NULL OR total_seats IS NULL OR occupied_seats IS NULL OR ts IS NULL
           AS incomplete,
         coalesce(total_seats <= 0 OR occupied_seats < 0, FALSE) AS bad_seats,
         schedule_id IS NOT NULL AND schedule_id NOT IN (SELECT schedule_id FROM s_schedules) AS unknown
  FROM occ_pos),
rows AS (SELECT source_file, count(*) AS n FROM occupancy GROUP BY source_file)
SELECT t.source_file, max(t.landed_at) AS landed_at, count(*) AS records, any_value(rows.n) - count(*) AS redelivered,
       count(*) FILTER (WHERE NOT (bad_fare OR incomplete OR bad_seats OR unknown)) AS stored,
       count(*) FILTER (WHERE bad_fare) AS invalid_fare, count(*) FILTER (WHERE incomplete) AS incomplete,
       count(*) FILTER (WHERE bad_seats) AS invalid_seats, count(*) FILTER (WHERE unknown) AS unknown_schedule,
       count(*) FILTER (WHERE NOT bad_fare AND raw_occupied_seats > total_seats) AS overbooked
FROM tagged t JOIN rows USING (source_file) GROUP BY t.source_file"""

LATE_ARRIVALS_SQL = f"""WITH {_S},
d AS (SELECT source_file, (epoch_us(landed_at) - epoch_us(ts)) / 3600e6 AS h FROM occ_pos WHERE ts IS NOT NULL)
SELECT source_file, count(*) AS late_records, max(h) AS max_delay_hours FROM d WHERE h > 48 GROUP BY source_file"""

DUPLICATE_DELIVERIES_SQL = """WITH
s AS (SELECT source_file, record_index, count(*) AS n FROM schedules GROUP BY ALL HAVING count(*) > 1),
o AS (SELECT source_file, record_index, count(*) AS n FROM occupancy GROUP BY ALL HAVING count(*) > 1)
SELECT 'schedules' AS feed, source_file, count(*) AS repeated_positions, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM s GROUP BY source_file
UNION ALL
SELECT 'occupancy', source_file, count(*), CAST(sum(n - 1) AS BIGINT) FROM o GROUP BY source_file"""

REPUBLISHED_SCHEDULES_SQL = f"""WITH {_S},
raw AS (SELECT schedule_id, source_file, {sql_feed_time('departure_time')} AS dep FROM schedules
        WHERE schedule_id IS NOT NULL)
SELECT schedule_id, count(DISTINCT source_file) AS files, min(source_file) AS first_file,
       count(DISTINCT dep) > 1 AS departure_changed
FROM raw GROUP BY schedule_id HAVING count(DISTINCT source_file) > 1"""

OCCUPANCY_BEFORE_SCHEDULE_SQL = f"""WITH {_S}
SELECT o.source_file, o.record_index, o.schedule_id, o.landed_at AS occupancy_landed_at,
       s.landed_at AS schedule_landed_at
FROM s_occupancy o JOIN s_schedules s USING (schedule_id) WHERE s.landed_at > o.landed_at"""

ORPHAN_RECORDS_SQL = f"""WITH {_S}
SELECT 'schedules' AS child, source_file, record_index, 'route_id' AS fk_column, route_id AS fk_value FROM sched_pos
WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM s_routes)
UNION ALL
SELECT 'schedules', source_file, record_index, 'operator_id', operator_id FROM sched_pos
WHERE operator_id IS NOT NULL AND operator_id NOT IN (SELECT operator_id FROM s_operators)
UNION ALL
SELECT 'occupancy', source_file, record_index, 'schedule_id', schedule_id FROM occ_pos
WHERE schedule_id IS NOT NULL AND schedule_id NOT IN (SELECT schedule_id FROM s_schedules)"""

OPERATOR_FEED_QUALITY_SQL = f"""WITH {_S},
tagged AS (
  SELECT p.operator_id,
         p.schedule_id IS NULL OR p.route_id IS NULL OR p.operator_id IS NULL AS missing_id,
         p.departure_time IS NULL OR p.arrival_time IS NULL AS bad_time,
         coalesce(p.arrival_time <= p.departure_time, FALSE) AS not_after,
         p.route_id IS NOT NULL AND p.route_id NOT IN (SELECT route_id FROM s_routes) AS unknown_route
  FROM sched_pos p WHERE p.operator_id IS NOT NULL),
sched AS (SELECT operator_id, count(*) AS n, count(*) FILTER (WHERE missing_id) AS missing_id,
                 count(*) FILTER (WHERE bad_time) AS bad_time, count(*) FILTER (WHERE not_after) AS not_after,
                 count(*) FILTER (WHERE unknown_route) AS unknown_route
          FROM tagged GROUP BY operator_id),
stored_sched AS (SELECT operator_id, count(*) AS n FROM s_schedules GROUP BY operator_id),
snap_tags AS (
  SELECT s.operator_id,
         (o.fare IS NULL OR isnan(o.fare) OR o.fare <= 1 OR o.fare >= 100000 OR o.seat_type IS NULL
          OR o.total_seats IS NULL OR o.occupied_seats IS NULL OR o.ts IS NULL
          OR coalesce(o.total_seats <= 0 OR o.occupied_seats < 0, FALSE)) AS bad
  FROM occ_pos o JOIN s_schedules s USING (schedule_id)),
snaps AS (SELECT operator_id, count(*) FILTER (WHERE NOT bad) AS ok, count(*) FILTER (WHERE bad) AS bad
          FROM snap_tags GROUP BY operator_id)
SELECT op.operator_id, op.name,
       CAST(coalesce(sc.n, 0) AS BIGINT) AS schedule_records, CAST(coalesce(ss.n, 0) AS BIGINT) AS schedules_stored,
       CAST(coalesce(sc.missing_id, 0) AS BIGINT) AS missing_id, CAST(coalesce(sc.bad_time, 0) AS BIGINT) AS bad_time,
       CAST(coalesce(sc.not_after, 0) AS BIGINT) AS arrival_not_after_departure,
       CAST(coalesce(sc.unknown_route, 0) AS BIGINT) AS unknown_route,
       CAST(coalesce(sn.ok, 0) AS BIGINT) AS snapshots_stored, CAST(coalesce(sn.bad, 0) AS BIGINT) AS snapshots_rejected
FROM s_operators op LEFT JOIN sched sc USING (operator_id) LEFT JOIN stored_sched ss USING (operator_id)
LEFT JOIN snaps sn USING (operator_id)"""
