"""Reports that tell a data team what to look into: missing files, spikes in issues, open issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Names of daily feed files: feed, day and depot.
FILE_NAME = r"^(schedules|occupancy)_(\d{8})_([^_]+)\.json\z"

#: Days of the week before that a day is compared with, and how many deviations above them are a spike.
SAME_WEEKDAYS, DEVIATIONS = (7, 14, 21, 28), 3.0


def missing_feed_days(schedules: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Per feed and depot: the days on which no file came, as gaps of consecutive days.

    Every depot should send a file of each feed on each day from the feed's
    first to its last. Only the names of files count, so the records shrink to
    distinct names before they are shuffled.
    """
    name, part = F.col("source_file"), lambda i: F.regexp_extract("source_file", FILE_NAME, i)
    names = schedules.select(name).distinct().unionByName(occupancy.select(name).distinct()).filter(name.rlike(FILE_NAME))
    day = F.try_to_date(part(2), "yyyyMMdd")
    days = names.select(part(1).alias("feed"), part(3).alias("depot"), day.alias("day")).filter("day is not null").distinct()
    periods = days.groupBy("feed").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    feeds = F.explode(F.array(F.lit("schedules"), F.lit("occupancy"))).alias("feed")
    expected = days.select("depot").distinct().select("depot", feeds).join(periods, "feed")
    # The days before the first and after the last count as sent, so that gaps at the ends are found like others.
    edges = expected.select("feed", "depot", F.explode(F.array(F.date_sub("first", 1), F.date_add("last", 1))).alias("day"))
    following = F.lead("day").over(Window.partitionBy("feed", "depot").orderBy("day"))
    gap = F.struct(F.date_add("day", 1).alias("first_day"), F.date_sub("_next", 1).alias("last_day"))
    gaps = (
        days.unionByName(edges)
        .withColumn("_next", following)
        .withColumn("_gap", F.when(F.datediff("_next", "day") > 1, gap))
        .groupBy("feed", "depot")
        .agg(
            F.sum(F.when(F.col("_gap").isNotNull(), F.datediff("_next", "day") - 1).otherwise(0)).alias("missing_days"),
            F.sort_array(F.collect_list("_gap")).alias("gaps"),
        )
    )
    length = (F.datediff("last", "first") + 1).cast("long").alias("expected_days")
    return expected.join(gaps, ["feed", "depot"]).select("feed", "depot", length, "missing_days", "gaps")


MISSING_FEED_DAYS_SQL = r"""WITH names AS (SELECT source_file AS f FROM schedules UNION SELECT source_file FROM occupancy),
parts AS (SELECT regexp_extract(f, '^(schedules|occupancy)_(\d{8})_([^_]+)\.json$', ['feed', 'day', 'depot']) AS p FROM names),
days AS (SELECT DISTINCT p.feed AS feed, p.depot AS depot, CAST(try_strptime(p.day, '%Y%m%d') AS DATE) AS day
         FROM parts WHERE p.feed <> '' AND try_strptime(p.day, '%Y%m%d') IS NOT NULL),
periods AS (SELECT feed, min(day) AS a, max(day) AS b FROM days GROUP BY feed),
calendar AS (SELECT feed, depot, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day
             FROM periods, (SELECT DISTINCT depot FROM days)),
marked AS (SELECT c.*, d.day IS NULL AS missing FROM calendar c LEFT JOIN days d USING (feed, depot, day)),
absent AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY feed, depot ORDER BY day) AS INTEGER) AS run FROM marked WHERE missing),
runs AS (SELECT feed, depot, min(day) AS first_day, max(day) AS last_day FROM absent GROUP BY feed, depot, run),
gaps AS (SELECT feed, depot, list(struct_pack(first_day := first_day, last_day := last_day) ORDER BY first_day) AS gaps
         FROM runs GROUP BY feed, depot)
SELECT m.feed, m.depot, count(*) AS expected_days, count(*) FILTER (missing) AS missing_days, coalesce(any_value(g.gaps), []) AS gaps
FROM marked m LEFT JOIN gaps g USING (feed, depot) GROUP BY m.feed, m.depot"""


def quality_issue_spikes(quality_log: DataFrame) -> DataFrame:
    """Per issue type and day: how many were logged, how many were to be expected, and whether that is a spike.

    Expected is the mean of the same weekday in the four weeks before, so a
    weekly pattern is none. Days without issues count as 0. The log's first
    four weeks only serve as history. Each day's count is sent on to the days
    that it is history for, so one aggregation finds all means.
    """
    logged = quality_log.groupBy("issue_type", F.to_date("detected_at").alias("report_date")).agg(F.count(F.lit(1)).alias("issue_count"))
    period = logged.agg(F.min("report_date").alias("first"), F.max("report_date").alias("last"))
    judged = period.select(F.date_add("first", max(SAME_WEEKDAYS)).alias("first"), "last").filter("first <= last")
    calendar = logged.select("issue_type").distinct().join(F.broadcast(judged))
    calendar = calendar.select("issue_type", F.explode(F.sequence("first", "last")).alias("report_date"), F.lit(0).cast("long").alias("issue_count"), F.lit(True).alias("judged"))
    later = F.explode(F.array(*(F.date_add("report_date", d) for d in SAME_WEEKDAYS))).alias("report_date")
    history = logged.select("issue_type", later, F.col("issue_count").alias("before"))
    usual = F.greatest("expected_count", F.lit(1.0))
    return (
        logged.unionByName(history, allowMissingColumns=True)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("issue_type", "report_date")
        .agg(F.sum("issue_count").alias("issue_count"), (F.coalesce(F.sum("before"), F.lit(0)) / len(SAME_WEEKDAYS)).alias("expected_count"), F.max("judged").alias("judged"))
        .filter("judged")
        .select("issue_type", "report_date", "issue_count", "expected_count", (F.col("issue_count") > usual + F.lit(DEVIATIONS) * F.sqrt(usual)).alias("is_spike"))
    )


QUALITY_ISSUE_SPIKES_SQL = """WITH logged AS (
  SELECT issue_type, CAST(timezone('UTC', detected_at) AS DATE) AS d, count(*) AS n FROM quality_log GROUP BY ALL),
calendar AS (SELECT issue_type, CAST(unnest(generate_series(a + 28, b, INTERVAL 1 DAY)) AS DATE) AS d
             FROM (SELECT DISTINCT issue_type FROM logged), (SELECT min(d) AS a, max(d) AS b FROM logged)),
judged AS (
  SELECT c.issue_type, c.d, coalesce((SELECT n FROM logged l WHERE l.issue_type = c.issue_type AND l.d = c.d), 0) AS n,
         coalesce((SELECT sum(n) FROM logged l WHERE l.issue_type = c.issue_type AND l.d IN (c.d - 7, c.d - 14, c.d - 21, c.d - 28)), 0) / 4.0::DOUBLE AS e
  FROM calendar c)
SELECT issue_type, d AS report_date, CAST(n AS BIGINT) AS issue_count, e AS expected_count,
       n > greatest(e, 1.0) + 3.0 * sqrt(greatest(e, 1.0)) AS is_spike
FROM judged"""


def quality_issue_listing(quality_log: DataFrame, issue_type=None, severity=None, resolved: bool | None = False) -> DataFrame:
    """Logged issues as they stand, filtered by type, severity and state; None means all."""
    chosen = {"issue_type": issue_type, "severity": severity, "resolved": resolved}
    rows = quality_log
    for column, value in chosen.items():
        if value is not None:
            rows = rows.filter(F.col(column) == F.lit(value))
    return rows.select("id", "issue_type", "severity", "record_id", "description", "detected_at", "resolved", "resolution_action")


QUALITY_ISSUE_LISTING_SQL = """SELECT id, issue_type, severity, record_id, description, timezone('UTC', detected_at) AS detected_at,
       resolved, resolution_action
FROM quality_log WHERE NOT resolved"""
