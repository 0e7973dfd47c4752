"""Alerts on coaches that fill up, each raised once, while occupancy files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatflow.operators.ingest import normalize_seat_type, occupancy_fields, occupancy_record_rules
from seatflow.operators.rules import reasons
from seatflow.plans.batch import read_existing
from seatflow.plans.stored_sql import sql_feed_time
from seatflow.session import configure_session

#: Snapshots fuller than this raise an alert.
HIGH_RATE = 0.8

ALERT = "schedule_id bigint, seat_type string, alerted_at timestamp"


def high_snapshots(records: DataFrame, limit: float = HIGH_RATE) -> DataFrame:
    """Valid snapshots whose occupancy rate is above the limit: schedule_id, seat_type, alerted_at (their landing).

    Records meet the rules of the occupancy load, but for the check that their
    schedule is stored.
    """
    rows = occupancy_fields(records)
    rows = rows.filter(F.size(reasons(**occupancy_record_rules(rows))) == 0)
    rate = F.col("occupied_seats").cast("double") / F.col("total_seats")
    return rows.filter(rate > limit).select("schedule_id", normalize_seat_type("seat_type").alias("seat_type"), F.col("landed_at").alias("alerted_at"))


def raise_alerts(snapshots: DataFrame, alerts_path: str) -> None:
    """Append an alert for every schedule and seat type of these high snapshots that has none yet."""
    first = snapshots.groupBy("schedule_id", "seat_type").agg(F.min("alerted_at").alias("alerted_at"))
    raised = read_existing(snapshots.sparkSession, alerts_path)
    new = first if raised is None else first.join(raised.select("schedule_id", "seat_type"), ["schedule_id", "seat_type"], "left_anti")
    new.write.mode("append").parquet(alerts_path)


def start_demand_alerts(stream: DataFrame, alerts_path: str, checkpoint: str, *, limit: float = HIGH_RATE, available_now: bool = False) -> StreamingQuery:
    """Append one alert per schedule and seat type to the table at ``alerts_path``.

    ``stream`` carries occupancy records with ``landed_at``, its files in
    landing order. The first high snapshot raises the alert. Each micro-batch
    adds only pairs that the table lacks, so later high snapshots, a drop below
    the limit, repeated deliveries and restarts change nothing, also if a
    micro-batch runs again.
    """
    configure_session(stream.sparkSession)
    high = high_snapshots(stream, limit)
    writer = high.writeStream.foreachBatch(lambda batch, _: raise_alerts(batch, alerts_path)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def raised_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts so far."""
    return spark.read.schema(ALERT).parquet(alerts_path)


STREAM_HIGH_DEMAND_ALERTS_SQL = f"""WITH high AS (
  SELECT schedule_id, CASE WHEN seat_type IN ('regular', 'premium', 'sleeper') THEN seat_type ELSE 'regular' END AS seat_type, landed_at
  FROM occupancy
  WHERE fare > 1 AND fare < 100000 AND schedule_id IS NOT NULL AND seat_type IS NOT NULL AND total_seats > 0 AND occupied_seats >= 0
    AND {sql_feed_time('"timestamp"')} IS NOT NULL AND CAST(least(occupied_seats, total_seats) AS DOUBLE) / total_seats > 0.8::DOUBLE)
SELECT schedule_id, seat_type, timezone('UTC', min(landed_at)) AS alerted_at FROM high GROUP BY schedule_id, seat_type"""
