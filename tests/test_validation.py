"""Constraint and record-rule tags on small frames with odd rows."""

from datetime import datetime

from seatflow.operators.validation import check_constraints, validate_records


def test_constraints_null_passes_check_but_not_not_null(spark):
    rows = [(1, "a", 10.0, 0.5, 40, 20, datetime(2024, 3, 1)), (2, "a", None, 1.5, -1, 3, None), (3, None, -5.0, None, 0, 0, datetime(2024, 3, 1))]
    df = spark.createDataFrame(rows, "schedule_id long, seat_type string, fare double, occupancy_rate double, total_seats int, occupied_seats int, timestamp timestamp")
    got = {r.schedule_id: r.violations for r in check_constraints(df, "occupancy").collect()}
    assert got[1] == []
    assert got[2] == ["fare_not_null", "rate_in_unit_interval", "timestamp_not_null", "total_seats_non_negative"]
    assert got[3] == ["fare_positive", "seat_type_not_null"]


def test_request_rules(spark):
    rows = [(1, 5, "regular", 0.5, None), (2, 0, "Premium", 1.2, 0.0), (3, None, None, None, float("nan"))]
    df = spark.createDataFrame(rows, "request_id long, route_id long, seat_type string, current_occupancy_rate double, current_fare double")
    got = {r.request_id: r.violations for r in validate_records(df, "request").collect()}
    assert got[1] == []
    assert got[2] == ["fare_null_or_positive", "rate_in_unit_interval", "route_id_positive", "seat_type"]
    assert got[3] == ["fare_null_or_positive", "rate_in_unit_interval", "route_id_positive", "seat_type"]


def test_operator_rules_allow_missing_contacts(spark):
    df = spark.createDataFrame([("Acme", None, None), ("", "x" * 101, "1" * 21)], "name string, contact_email string, contact_phone string")
    got = [r.violations for r in validate_records(df, "operator").collect()]
    assert got == [[], ["email_length", "name_length", "phone_length"]]
