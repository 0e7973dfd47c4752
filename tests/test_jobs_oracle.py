"""Loads, quality reports, lookups and merges against DuckDB statements of them."""

import pytest

from seatflow.operators import lookups as L
from seatflow.operators import merge as M
from seatflow.operators import quality as Q
from seatflow.plans import jobs
from seatflow.plans import stored as S
from tests.support import assert_same

CASES = [
    ("load_routes", S.LOAD_ROUTES_SQL),
    ("load_operators", S.LOAD_OPERATORS_SQL),
    ("ingest_schedules", S.INGEST_SCHEDULES_SQL),
    ("quarantine_schedules", S.QUARANTINE_SCHEDULES_SQL),
    ("quarantine_occupancy", S.QUARANTINE_OCCUPANCY_SQL),
    ("batch_quality_issues", Q.BATCH_QUALITY_ISSUES_SQL),
    ("quality_issue_summary", Q.QUALITY_ISSUE_SUMMARY_SQL),
    ("quality_report", Q.QUALITY_REPORT_SQL),
    ("unresolved_issue_backlog", Q.UNRESOLVED_ISSUE_BACKLOG_SQL),
    ("issue_resolution_times", Q.ISSUE_RESOLUTION_TIMES_SQL),
    ("file_quality_scorecard", Q.FILE_QUALITY_SCORECARD_SQL),
    ("late_arrivals", Q.LATE_ARRIVALS_SQL),
    ("duplicate_deliveries", Q.DUPLICATE_DELIVERIES_SQL),
    ("republished_schedules", Q.REPUBLISHED_SCHEDULES_SQL),
    ("occupancy_before_schedule", Q.OCCUPANCY_BEFORE_SCHEDULE_SQL),
    ("orphan_records", Q.ORPHAN_RECORDS_SQL),
    ("operator_feed_quality", Q.OPERATOR_FEED_QUALITY_SQL),
    ("route_by_id", L.ROUTE_BY_ID_SQL),
    ("active_operators", L.ACTIVE_OPERATORS_SQL),
    ("route_listing", L.ROUTE_LISTING_SQL),
    ("schedules_for_route", L.SCHEDULES_FOR_ROUTE_SQL),
    ("schedule_with_occupancy", L.SCHEDULE_WITH_OCCUPANCY_SQL),
    ("schedule_occupancy_summary", L.SCHEDULE_OCCUPANCY_SUMMARY_SQL),
    ("upsert_routes", M.UPSERT_ROUTES_SQL),
    ("upsert_operators", M.UPSERT_OPERATORS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), sql, sf_dir)


def test_daily_metrics_in_order(spark, sf_dir):
    assert_same(jobs.data_quality_metrics(spark, sf_dir), Q.DATA_QUALITY_METRICS_SQL, sf_dir, ordered=True)
