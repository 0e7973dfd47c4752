"""Pricing quote requests as they arrive on a stream.

The route table and the fare history are fixed for the run: the history
aggregate (one row per route and seat type) is written once at start, so a
micro-batch joins its requests to two small tables and prices them with the
served quote formula. Quotes, unrounded pricing results and invalid requests
are appended insert-if-absent on ``request_id``, so a restart or a replayed
file adds no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seatflow.operators.analytics import history_points
from seatflow.operators.pricing import QUOTE_FARES_SQL, invalid_quote_requests, priced_quotes, published_quotes, result_rows
from seatflow.plans.batch import append, read_existing
from seatflow.plans.stored import Stored
from seatflow.session import configure_session

REQUEST_SCHEMA = (
    "request_id bigint, route_id bigint, seat_type string, current_occupancy_rate double, "
    "departure_time timestamp, current_fare double, requested_at timestamp"
)


def _new(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    existing = read_existing(spark, path)
    return df if existing is None else df.join(existing.select("request_id"), "request_id", "left_anti")


class QuoteBatchPricer:
    def __init__(self, target: str):
        self.target = target.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        configure_session(spark)
        t = self.target
        routes = spark.read.parquet(f"{t}/routes")
        history = spark.read.parquet(f"{t}/history")
        requests = batch.dropDuplicates(["request_id"])
        priced = priced_quotes(requests, None, history=history, routes=routes).persist()
        try:
            append(_new(published_quotes(priced), spark, f"{t}/quotes"), f"{t}/quotes")
            append(_new(result_rows(priced), spark, f"{t}/pricing_results"), f"{t}/pricing_results")
        finally:
            priced.unpersist()
        append(_new(invalid_quote_requests(requests, routes), spark, f"{t}/invalid_requests"), f"{t}/invalid_requests")


def prepare_pricing_state(stored: Stored, target: str) -> None:
    """Write the routes and the history aggregate the stream prices against.

    ``target`` must be a new folder; nothing existing is replaced.
    """
    t = target.rstrip("/")
    stored.routes.write.mode("errorifexists").parquet(f"{t}/routes")
    history_points(stored).write.mode("errorifexists").parquet(f"{t}/history")


def start_quote_pricing(
    requests_stream: DataFrame,
    target: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    processing_time: str = "10 seconds",
) -> StreamingQuery:
    writer = requests_stream.writeStream.foreachBatch(QuoteBatchPricer(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def request_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Quote request files (Parquet) landing in ``landing_dir`` as a stream."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def streamed_quotes(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target.rstrip('/')}/quotes").select(
        "request_id", "suggested_fare", "fare_adjustment_percentage", "confidence_score", "calculation_timestamp"
    )


# ------------------------------------------------------------------ SQL statements for tests
# The streamed quotes equal the batch quotes; DuckDB statement over the raw
# tables as views.

STREAM_QUOTE_PRICING_SQL = (
    "SELECT request_id, suggested_fare, fare_adjustment_percentage, confidence_score, calculation_timestamp "
    "FROM (" + QUOTE_FARES_SQL + ")"
)
