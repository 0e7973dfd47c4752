"""Small hand-made tables: the summary statistics and the cleaning of
anomalous snapshots, with every value worked out by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seatflow.operators.analytics import occupancy_stats
from seatflow.operators.dimensions import load_operators, load_routes
from seatflow.operators.ingest import ingest_occupancy, ingest_schedules
from seatflow.operators.quality import batch_quality_issues
from seatflow.plans.stored import Stored

AS_OF = "2025-06-15 00:00:00"
LANDED = datetime(2025, 6, 14, 6, 0)


@pytest.fixture(scope="module")
def stored(spark):
    routes = spark.createDataFrame(
        [(1, "Alpha", "Beta", 148.0), (2, "Beta", "Gamma", 206.0), (3, "Gamma", "Delta", 346.0), (4, "Delta", "Alpha", 595.0)],
        "route_id long, origin string, destination string, distance_km double",
    ).withColumn("_row_order", F.struct(F.lit("r").alias("f"), F.col("route_id").alias("i")))
    operators = spark.createDataFrame(
        [(1, "First Coaches", "a@example.invalid", "+1 555"), (2, "Second Lines", None, None)],
        "operator_id long, name string, contact_email string, phone string",
    ).withColumn("_row_order", F.struct(F.lit("o").alias("f"), F.col("operator_id").alias("i")))
    schedules = spark.createDataFrame(
        [
            ("s.json", 0, LANDED, 1001, 1, 1, "2025-06-15T08:00:00", "2025-06-15T11:30:00", "2025-06-15"),
            ("s.json", 1, LANDED, 1002, 2, 2, "2025-06-15T14:00:00", "2025-06-15T18:30:00", "2025-06-15"),
        ],
        "source_file string, record_index int, landed_at timestamp, schedule_id long, route_id long, "
        "operator_id long, departure_time string, arrival_time string, date string",
    )
    occupancy = spark.createDataFrame(
        [
            ("o.json", 0, LANDED, 1001, "regular", 40, 32, 350.0, "2025-06-14T10:00:00"),
            ("o.json", 1, LANDED, 1001, "premium", 20, 15, 525.0, "2025-06-14T10:00:00"),
            ("o.json", 2, LANDED, 1002, "regular", 45, 20, 280.0, "2025-06-14T10:00:00"),
        ],
        "source_file string, record_index int, landed_at timestamp, schedule_id long, seat_type string, "
        "total_seats int, occupied_seats int, fare double, timestamp string",
    )
    r = load_routes(routes, AS_OF).table
    o = load_operators(operators, AS_OF).table
    s = ingest_schedules(schedules, r, o, AS_OF).table
    occ = ingest_occupancy(occupancy, s, AS_OF).table
    return Stored(r, o, s, occ), schedules


def test_summary_statistics(stored):
    row = occupancy_stats(stored[0]).collect()[0]
    assert row.total_schedules == 2
    # rates are recomputed from the counts: 0.8, 0.75 and 20/45
    assert (row.average_occupancy_rate, row.min_occupancy_rate, row.max_occupancy_rate) == (0.665, 0.444, 0.8)
    assert (row.average_fare, row.min_fare, row.max_fare) == (385.0, 280.0, 525.0)
    assert (row.total_seats_available, row.total_seats_occupied) == (105, 67)
    assert row.date_range == "all dates"


def test_filtered_and_empty_statistics(stored):
    one = occupancy_stats(stored[0], route_id=2).collect()[0]
    assert (one.total_schedules, one.average_fare, one.route_id) == (1, 280.0, 2)
    none = occupancy_stats(stored[0], route_id=0, date="2025-06-16", seat_type="sleeper").collect()[0]
    assert (none.total_schedules, none.average_occupancy_rate, none.total_seats_available) == (0, 0.0, 0)
    assert none.date_range == "2025-06-16"


def test_anomalous_snapshots(spark, stored):
    s_table, raw_schedules = stored[0].schedules, stored[1]
    extra = spark.createDataFrame(
        [(9001, 5000, 1), (9002, 5000, 2), (9003, 5000, 3), (9004, 5000, 4)],
        "schedule_id long, route_id long, operator_id long",
    )
    sched = s_table.select("schedule_id").unionByName(extra.select("schedule_id"))
    rows = [
        ("a.json", 0, LANDED, 9001, "regular", 40, 50, 350.0, "2025-06-14T10:00:00"),
        ("a.json", 1, LANDED, 9002, "regular", 20, 15, -100.0, "2025-06-14T10:00:00"),
        ("a.json", 2, LANDED, 9003, "regular", 30, 25, 999999.0, "2025-06-14T10:00:00"),
        ("a.json", 3, LANDED, 9004, "regular", 0, 5, 200.0, "2025-06-14T10:00:00"),
        ("a.json", 4, LANDED, 1002, "regular", 40, 45, -100.0, "2025-06-14T10:00:00"),
    ]
    raw = spark.createDataFrame(
        rows,
        "source_file string, record_index int, landed_at timestamp, schedule_id long, seat_type string, "
        "total_seats int, occupied_seats int, fare double, timestamp string",
    )
    result = ingest_occupancy(raw, sched, AS_OF)
    kept = {r.schedule_id: (r.occupied_seats, r.occupancy_rate) for r in result.table.collect()}
    assert kept == {9001: (40, 1.0)}
    reasons = {r.schedule_id: r.reasons for r in result.rejects.collect()}
    assert reasons == {9002: ["invalid_fare"], 9003: ["invalid_fare"], 9004: ["invalid_seats"], 1002: ["invalid_fare"]}
    issues = {r.issue_type: r.affected_rows for r in batch_quality_issues(raw_schedules, raw, AS_OF).collect()}
    assert issues == {"invalid_fare": 3, "impossible_occupancy": 2}
