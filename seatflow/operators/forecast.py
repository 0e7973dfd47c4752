"""Forecasting how full coaches get.

A linear model of route, seat type and the time left before departure. It is
fitted on the means of groups of snapshots, weighted by their number, so the
snapshots themselves are read once and the fit doesn't grow with them.
"""

from __future__ import annotations

from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.functions.numeric import exact_mean
from seatflow.functions.times import hours_between, ts_lit
from seatflow.plans.stored import Stored, facts

#: Time before departure counts in steps of so many hours, up to LONGEST steps; later snapshots than departure are one step.
STEP_HOURS, LONGEST = 6, 40

#: Strength of the pull of groups with few snapshots towards the overall mean.
PULL = 1e-4


def demand_forecast(stored: Stored, as_of=None) -> DataFrame:
    """Forecast the occupancy rate of every snapshot taken at or after ``as_of`` from those before.

    A forecast sees the snapshot's route, seat type and time before departure,
    none of its counts. Routes and seat types without earlier snapshots get
    the forecast of an average one; without any earlier snapshot it is 0.5.
    """
    ahead = F.floor(hours_between("departure_time", "timestamp") / STEP_HOURS)
    rows = facts(stored).select(
        "source_file",
        "record_index",
        "route_id",
        "seat_type",
        "occupancy_rate",
        (F.col("timestamp") < ts_lit(as_of)).alias("past"),
        F.col("route_id").cast("string").alias("route"),
        F.greatest(F.least(ahead, F.lit(LONGEST)), F.lit(-1)).cast("string").alias("ahead"),
    )
    features = ["route", "seat_type", "ahead"]
    groups = rows.filter("past").groupBy(*features).agg(exact_mean("occupancy_rate").alias("rate"), F.count("occupancy_rate").cast("double").alias("n"))
    groups = groups.filter("n > 0")
    later = rows.filter("not past")
    if groups.isEmpty():
        predicted = later.withColumn("prediction", F.lit(0.5))
    else:
        formula = RFormula(formula="rate ~ route + seat_type + ahead", handleInvalid="keep").fit(groups)
        fit = LinearRegression(weightCol="n", regParam=PULL, standardization=False, solver="normal")
        predicted = fit.fit(formula.transform(groups)).transform(formula.transform(later))
    return predicted.select(
        "source_file",
        "record_index",
        "route_id",
        "seat_type",
        F.col("occupancy_rate").alias("actual_occupancy_rate"),
        F.greatest(F.least(F.col("prediction"), F.lit(1.0)), F.lit(0.0)).alias("predicted_occupancy_rate"),
    )
