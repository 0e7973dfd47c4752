"""Each analytics report against an independent DuckDB statement of it."""

import pytest

from seatflow.operators import analytics as A
from seatflow.plans import jobs
from tests.support import assert_same

CASES = [
    ("occupancy_facts", A.OCCUPANCY_FACTS_SQL),
    ("occupancy_stats", A.OCCUPANCY_STATS_SQL),
    ("occupancy_stats_by_route", A.OCCUPANCY_STATS_BY_ROUTE_SQL),
    ("route_statistics", A.ROUTE_STATISTICS_SQL),
    ("route_popularity_recent", A.ROUTE_POPULARITY_RECENT_SQL),
    ("route_popularity_score", A.ROUTE_POPULARITY_SCORE_SQL),
    ("system_summary", A.SYSTEM_SUMMARY_SQL),
    ("freshness_report", A.FRESHNESS_REPORT_SQL),
    ("recent_history", A.RECENT_HISTORY_SQL),
    ("latest_snapshot", A.LATEST_SNAPSHOT_SQL),
    ("occupancy_histogram", A.OCCUPANCY_HISTOGRAM_SQL),
    ("seat_type_breakdown", A.SEAT_TYPE_BREAKDOWN_SQL),
    ("peak_hours", A.PEAK_HOURS_SQL),
    ("route_daily_trend", A.ROUTE_DAILY_TREND_SQL),
    ("revenue_by_route_hour_weekday", A.REVENUE_BY_ROUTE_HOUR_WEEKDAY_SQL),
    ("revenue_per_km", A.REVENUE_PER_KM_SQL),
    ("demand_by_weekday_hour", A.DEMAND_BY_WEEKDAY_HOUR_SQL),
    ("route_profile", A.ROUTE_PROFILE_SQL),
    ("schedules_by_time_of_day", A.SCHEDULES_BY_TIME_OF_DAY_SQL),
    ("lead_time_fill", A.LEAD_TIME_FILL_SQL),
    ("fare_outliers", A.FARE_OUTLIERS_SQL),
    ("operator_occupancy", A.OPERATOR_OCCUPANCY_SQL),
    ("routes_per_operator", A.ROUTES_PER_OPERATOR_SQL),
    ("routes_ranked_30d", A.ROUTES_RANKED_30D_SQL),
    ("booking_pace", A.BOOKING_PACE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), sql, sf_dir)
