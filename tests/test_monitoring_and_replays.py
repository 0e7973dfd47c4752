"""Monitoring, cube and replays against DuckDB statements of them, and on small rows that are made up for the tests."""

from datetime import date, datetime, timedelta

import pytest

from seatflow.operators import cube, lookups, monitoring, pricing, replay, validation
from seatflow.operators.merge import upsert_operators
from seatflow.plans import jobs
from seatflow.plans.stored import Stored, materialized_stored
from tests.support import assert_same

CASES = [
    ("constraint_violations", validation.CONSTRAINT_VIOLATIONS_SQL),
    ("missing_feed_days", monitoring.MISSING_FEED_DAYS_SQL),
    ("quality_issue_spikes", monitoring.QUALITY_ISSUE_SPIKES_SQL),
    ("quality_issue_listing", monitoring.QUALITY_ISSUE_LISTING_SQL),
    ("schedule_search", lookups.SCHEDULE_SEARCH_SQL),
    ("pricing_history", pricing.PRICING_HISTORY_SQL),
    ("pricing_backtest", replay.PRICING_BACKTEST_SQL),
    ("quotes_at_request_time", replay.QUOTES_AT_REQUEST_TIME_SQL),
    ("occupancy_cube", cube.OCCUPANCY_CUBE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    assert_same(getattr(jobs, name)(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


@pytest.mark.parametrize("filters", [{}, {"route_id": 1001}, {"seat_type": "sleeper"}, {"date": "2024-05-10"}, {"route_id": 1001, "date": "2024-05-29", "seat_type": "regular"}])
def test_cube_answers_filters(spark, sf_dir, filters):
    cells = jobs.occupancy_cube(spark, sf_dir)
    for name in ("route_id", "date", "seat_type"):
        cells = cells.filter(f"{name} = '{filters[name]}'" if name in filters else f"{name} is null")
    measures = [c for c in cells.columns if c not in ("route_id", "date", "seat_type")]
    assert cells.select(*measures).collect() == jobs.occupancy_stats(spark, sf_dir, **filters).select(*measures).collect()


def test_cube_sums_snapshots_before_the_join(spark, sf_dir):
    plan = cube.occupancy_cube(materialized_stored(spark, sf_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [schedule_id" in plan[plan.rindex("Join Inner"):]


def test_each_constraint_is_broken_alone(spark):
    t = "2024-05-01T08:00:00", "2024-05-01T09:00:00", "2024-05-01"
    routes = [(1, "A", "B", 5.0), (2, None, "B", 5.0), (3, "A", "", 5.0), (4, "A", "B", 0.0), (5, "A", "B", float("nan")), (4, "A", "B", 0.0)]
    operators = [(1, "A", None, None), (2, None, None, None), (3, "x" * 101, None, None), (4, "A", "x" * 101, None), (5, "A", None, "1" * 21)]
    schedules = [("s", 0, 1, 1, 1, *t), ("s", 1, 1, None, 1, *t), ("s", 2, 1, 1, 1, t[0], "TBD", t[2]), ("s", 3, 1, 1, 1, t[1], t[0], t[2]), ("s", 4, 1, 1, 1, t[0], t[1], "1 May")]
    good = ("o", 0, 1, "regular", 10, 5, 9.0, 0.5)
    changes = [{}, {2: None}, {6: -1.0}, {4: 0, 5: 0}, {5: 11}, {7: 1.5}, {7: float("nan")}, {3: "Premium"}, {5: -1}]
    occupancy = [tuple(i if k == 1 else c.get(k, v) for k, v in enumerate(good)) for i, c in enumerate(changes)]
    found = validation.constraint_violations(
        spark.createDataFrame(routes, "route_id long, origin string, destination string, distance_km double"),
        spark.createDataFrame(operators, "operator_id long, name string, contact_email string, phone string"),
        spark.createDataFrame(schedules, "source_file string, record_index int, schedule_id long, route_id long, operator_id long, departure_time string, arrival_time string, date string"),
        spark.createDataFrame(occupancy, "source_file string, record_index int, schedule_id long, seat_type string, total_seats int, occupied_seats int, fare double, occupancy_rate double"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        *[("occupancy", f"o#{i}", c) for i, c in enumerate(["not_null", "fare_positive", "seats_valid", "seats_valid", "rate_valid", "rate_valid", "seat_type_known", "seats_valid"], 1)],
        *[("operators", str(i), c) for i, c in enumerate(["not_null", "name_length", "contact_length", "contact_length"], 2)],
        *[("routes", str(i), c) for i, c in enumerate(["not_null", "name_length", "distance_positive"], 2)],
        *[("schedules", f"s#{i}", c) for i, c in enumerate(["not_null", "not_null", "arrival_after_departure", "not_null"], 1)],
    ]


def test_removed_files_are_gaps(spark):
    first = date(2024, 2, 27)
    names = [f"{feed}_{first + timedelta(days=i):%Y%m%d}_{depot}.json" for feed in ("schedules", "occupancy") for depot in ("d1", "d2") for i in range(10) if not (feed == "schedules" and depot == "d2" and i in (0, 3, 4, 9))]
    names += ["schedules_20240231_d1.json", "schedules_20250101_d_1.json", "SCHEDULES_20250101_d1.json", "schedules_20250101_.json"]
    feeds = [spark.createDataFrame([(n,) for n in names if ("occ" in n) == occ], "source_file string") for occ in (False, True)]
    rows = {(r.feed, r.depot): r for r in monitoring.missing_feed_days(*feeds).collect()}
    assert len(rows) == 4 and all(r.expected_days == 10 for r in rows.values())
    days = [tuple((d - first).days for d in g) for g in rows["schedules", "d2"].gaps]
    assert days == [(0, 0), (3, 4), (9, 9)] and rows["schedules", "d2"].missing_days == 4
    assert all(r.gaps == [] and r.missing_days == 0 for k, r in rows.items() if k != ("schedules", "d2"))


def test_a_weekly_pattern_is_no_spike(spark):
    start = datetime(2024, 3, 4)
    counts = {("weekly", d): 30 if d % 7 == 0 else 1 for d in range(50)} | {("rare", 40): 5, ("rare", 45): 4}
    counts["weekly", 37] = 20
    rows = [(kind, start + timedelta(days=d)) for (kind, d), n in counts.items() for _ in range(n)]
    found = monitoring.quality_issue_spikes(spark.createDataFrame(rows, "issue_type string, detected_at timestamp")).collect()
    assert len(found) == 2 * (50 - 28)
    assert {(r.issue_type, (r.report_date - start.date()).days) for r in found if r.is_spike} == {("weekly", 37), ("rare", 40)}


def test_backtest_by_hand(spark):
    at = lambda h: datetime(2024, 5, 1, h)
    routes = spark.createDataFrame([(1, 300.0)], "route_id long, distance_km double")
    schedules = spark.createDataFrame([(7, 1, at(14)), (8, 1, at(14))], "schedule_id long, route_id long, departure_time timestamp")
    snapshots = [(7, "regular", at(1), 5, 0.5, 100.0), (7, "regular", at(2), 9, 0.9, 100.0), (7, "regular", at(13), 10, 1.0, 120.0), (7, "regular", at(14), 8, 0.8, 120.0), (8, "sleeper", at(1), 1, 0.1, 50.0)]
    rows = [(*s, "f", i) for i, s in enumerate(snapshots)]
    occupancy = spark.createDataFrame(rows, "schedule_id long, seat_type string, timestamp timestamp, occupied_seats int, occupancy_rate double, fare double, source_file string, record_index int")
    got = replay.pricing_backtest(Stored(routes, None, schedules, occupancy)).collect()
    # 4 seats at 100, a fare the model keeps; then 1 seat at 100, which it makes 100 * 1.25 = 125; 2 seats are given back.
    assert [tuple(r) for r in got] == [(1, 5, 500.0, 525.0, 5.0)]


def test_history_ends_at_the_request(spark):
    at = lambda d, h=0, m=0: datetime(2024, 5, d, h, m)
    snapshots = [(1, "regular", at(1, 1, i), at(9) - timedelta(hours=i), "f", i, 10.0 + i) for i in range(60)] + [(1, "regular", at(2), at(1), "g", 0, 99.0), (2, "regular", at(1), at(1), "g", 1, 7.0)]
    requests = [(1, 1, "regular", at(1)), (2, 1, "regular", at(1, 1, 0)), (3, 1, "regular", at(1, 1, 30)), (4, 1, "regular", at(3)), (5, 2, "sleeper", at(3)), (6, 2, "regular", at(1))]
    got = replay.history_at_requests(
        spark.createDataFrame(requests, "request_id long, route_id long, seat_type string, requested_at timestamp"),
        spark.createDataFrame(snapshots, "route_id long, seat_type string, landed_at timestamp, timestamp timestamp, source_file string, record_index int, fare double"),
        depth=50,
    )
    assert sorted(tuple(r) for r in got.collect()) == [(1, 0, None), (2, 1, 10.0), (3, 31, 25.0), (4, 50, 34.5), (5, 0, None), (6, 1, 7.0)]


def test_a_single_change_leaves_a_new_operator_without_update(spark):
    stored = spark.createDataFrame([(5, "Old", None, None, True, datetime(2024, 1, 1), None)], "operator_id long, name string, contact_email string, contact_phone string, is_active boolean, created_at timestamp, updated_at timestamp")
    changes = [(1, "New", "a@example.org", None), (2, "Twice", "b@example.org", None), (3, "Twice", None, "12"), (4, "Old", "c@example.org", None)]
    changes = spark.createDataFrame([(*c, datetime(2024, 5, c[0])) for c in changes], "seq long, name string, contact_email string, contact_phone string, changed_at timestamp")
    got = {r.name: (r.operator_id, r.contact_email, r.contact_phone, r.created_at.month, r.updated_at and r.updated_at.day) for r in upsert_operators(stored, changes).collect()}
    assert got == {"Old": (5, "c@example.org", None, 1, 4), "New": (6, "a@example.org", None, 5, None), "Twice": (7, None, "12", 5, 3)}
