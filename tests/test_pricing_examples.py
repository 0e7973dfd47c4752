"""Worked pricing examples: both formulas on fixed inputs with a fixed clock."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seatflow.operators.pricing import model_prices, quote_prices, tapered_base_fare

SCHEMA = (
    "distance_km double, seat_type string, current_occupancy_rate double, departure_time timestamp, "
    "current_fare double, history_points int, history_mean_fare double, now timestamp"
)
NOW = datetime(2025, 6, 15, 0, 0)

# (km, seat, rate, departure, current fare) -> model (fare, pct, conf), quote (fare, pct, conf)
EXAMPLES = [
    (148.0, "regular", 0.85, datetime(2025, 6, 15, 8, 0), 350.0, (455.0, 30.0, 0.75), (452.81, 29.4, 0.64)),
    (206.0, "premium", 0.25, datetime(2025, 6, 16, 2, 0), 500.0, (435.0, -13.0, 0.75), (450.00, -10.0, 0.64)),
    (346.0, "sleeper", 0.60, datetime(2025, 6, 15, 1, 30), 800.0, (865.0, 8.1, 0.75), (864.00, 8.0, 0.72)),
    (595.0, "sleeper", 0.40, datetime(2025, 6, 25, 12, 0), 1200.0, (1255.0, 4.6, 0.75), (1254.00, 4.5, 0.64)),
    (595.0, "sleeper", 0.50, None, None, (2095.0, 10.0, 0.75), (2290.75, 10.0, 0.64)),
]


@pytest.fixture(scope="module")
def inputs(spark):
    rows = [(e[0], e[1], e[2], e[3], e[4], 0, None, NOW) for e in EXAMPLES]
    return spark.createDataFrame(rows, SCHEMA).withColumn("i", F.monotonically_increasing_id())


def test_model_formula(inputs):
    got = model_prices(inputs).orderBy("i").collect()
    for row, example in zip(got, EXAMPLES):
        assert row.error is None
        assert (row.suggested_fare, row.fare_adjustment_percentage, row.confidence_score) == example[5]


def test_quote_formula(inputs):
    from seatflow.functions.numeric import py_round

    got = (
        quote_prices(inputs)
        .select("i", py_round("fare", 2).alias("f"), py_round("percentage", 1).alias("p"), py_round("confidence", 2).alias("c"))
        .orderBy("i")
        .collect()
    )
    for row, example in zip(got, EXAMPLES):
        assert (row.f, row.p, row.c) == example[6]


def test_tapered_tariff(spark):
    rows = [(100.0, "regular", 250.0), (300.0, "regular", 675.0), (500.0, "regular", 1000.0),
            (200.0, "premium", 700.0), (200.0, "sleeper", 800.0), (200.0, "unknown", 500.0)]
    df = spark.createDataFrame(rows, "d double, s string, want double")
    for r in df.select(tapered_base_fare(F.col("d"), F.col("s")).alias("got"), "want").collect():
        assert r.got == r.want


def test_model_input_errors(spark):
    rows = [(-50.0, "regular", 0.5), (0.0, "regular", 0.5), (100.0, "business", 0.5), (100.0, None, 0.5),
            (100.0, "regular", -0.1), (100.0, "regular", 1.5), (100.0, "regular", float("nan")), (100.0, "regular", None)]
    df = spark.createDataFrame(
        [(d, s, r, None, None, 0, None, NOW) for d, s, r in rows], SCHEMA
    )
    errors = [r.error for r in model_prices(df).collect()]
    assert errors == [
        "Route distance must be positive",
        "Route distance must be positive",
        "Invalid seat type: business",
        "Invalid seat type: None",
        "Occupancy rate must be between 0 and 1",
        "Occupancy rate must be between 0 and 1",
        "Occupancy rate must be between 0 and 1",
        "Occupancy rate must be between 0 and 1",
    ]


def test_model_reasoning_and_constraints(spark):
    # a fare of 2 with a floor of 1.4 rounds to 0: the rounding follows the clamp
    df = spark.createDataFrame([(10.0, "regular", 0.1, None, 2.0, 0, None, NOW)], SCHEMA)
    row = model_prices(df).collect()[0]
    assert row.suggested_fare == 0.0
    assert row.reasoning == (
        "Low occupancy (10.0%) suggests price reduction; No time information available; "
        "Standard route pricing; Rounded to nearest 5"
    )


def test_factor_examples(spark):
    from seatflow.operators.pricing import confidence_score, constrain_fare, occupancy_factor, route_factor

    occ = spark.createDataFrame([(0.9,), (0.2,), (0.5,), (0.8,), (0.3,)], "r double")
    assert [r.f for r in occ.select(occupancy_factor(F.col("r")).alias("f")).collect()] == [1.25, 0.933, 1.0, 1.0, 1.0]
    routes = spark.createDataFrame([(600.0, "sleeper"), (80.0, "premium"), (80.0, "regular")], "d double, s string")
    assert [r.f for r in routes.select(route_factor(F.col("d"), F.col("s")).alias("f")).collect()] == [1.1, 0.95, 1.0]
    fares = spark.createDataFrame([(100.0, 50.0), (100.0, 300.0), (100.0, 123.0), (100.0, 122.5), (100.0, 127.5)], "b double, raw double")
    got = [r.f for r in fares.select(constrain_fare(F.col("b"), F.col("raw")).alias("f")).collect()]
    assert got == [70.0, 250.0, 125.0, 120.0, 130.0]
    conf = spark.createDataFrame([(100, 0.8), (5, 0.3), (20, None)], "k int, p double")
    got = [r.c for r in conf.select(confidence_score(F.col("k"), F.col("p")).alias("c")).collect()]
    assert got == [1.0, 0.73, 0.95]
