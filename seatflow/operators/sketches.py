"""Approximate aggregates for dashboards at scale, and heavy-hitter detection.

Both sketches are Spark's mergeable aggregates (HyperLogLog++ and the
Greenwald-Khanna quantile summary), so every partition builds a small
summary and only summaries cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_schedules_by_route(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct schedules with snapshots per route, and exact snapshots."""
    return facts.groupBy("route_id").agg(
        F.approx_count_distinct("schedule_id", rsd).cast("long").alias("approx_schedules"),
        F.count(F.lit(1)).cast("long").alias("snapshots"),
    )


def approx_fare_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th-percentile fare per route and seat type.

    The rank error is at most n / ``accuracy``; each reported value is a fare
    that occurs in the group.
    """
    q = F.percentile_approx("fare", [0.5, 0.95], accuracy)
    return (
        facts.groupBy("route_id", "seat_type")
        .agg(F.count(F.lit(1)).cast("long").alias("snapshots"), q.alias("_q"))
        .select("route_id", "seat_type", "snapshots", F.col("_q")[0].alias("median_fare"), F.col("_q")[1].alias("p95_fare"))
    )


def heavy_hitter_schedules(raw_occupancy: DataFrame, share: float = 0.01) -> DataFrame:
    """Schedules holding more than ``share`` of all raw occupancy rows.

    Counts are aggregated partially on every partition before the shuffle,
    so the hot keys themselves are reduced map-side; the total row count is
    one global aggregate joined to the per-key counts.
    """
    total = raw_occupancy.agg(F.count(F.lit(1)).alias("_total"))
    per_key = (
        raw_occupancy.filter(F.col("schedule_id").isNotNull())
        .groupBy("schedule_id")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    return (
        per_key.crossJoin(total)
        .filter(F.col("approx_rows") > F.lit(float(share)) * F.col("_total"))
        .select("schedule_id", F.col("approx_rows").cast("long"))
    )


# ------------------------------------------------------------------ SQL statements for tests
# The heavy-hitter counts above are exact, so a plain statement gives the same
# rows over the raw occupancy table.

HEAVY_HITTER_SCHEDULES_SQL = """SELECT schedule_id, count(*) AS approx_rows FROM occupancy
WHERE schedule_id IS NOT NULL GROUP BY schedule_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM occupancy)"""
