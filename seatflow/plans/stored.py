"""The stored tables, derived from the raw inputs by the batch load.

``build_stored`` runs the dimension loads and both feed ingests on empty
stored tables and returns lazy DataFrames; nothing is computed until a query
or a sink acts. ``facts`` is the snapshot-to-schedule join that most analytics
start from.

The stored schedules and occupancy keep two lineage columns beyond their
published layout: the file position and ``landed_at`` of the record they
came from, which the freshness and late-arrival reports need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatflow.config import as_of_text
from seatflow.operators.dimensions import load_operators, load_routes
from seatflow.operators.ingest import ingest_occupancy, ingest_schedules
from seatflow.session import checkpoint_root, configure_session, scratch_path
from seatflow.sources.inputs import Inputs, read_inputs


@dataclass(frozen=True)
class Stored:
    routes: DataFrame
    operators: DataFrame
    schedules: DataFrame
    occupancy: DataFrame


def build_stored(inputs: Inputs, as_of=None) -> Stored:
    routes = load_routes(inputs.routes, as_of).table
    operators = load_operators(inputs.operators, as_of).table
    schedules = ingest_schedules(inputs.schedules, routes, operators, as_of).table
    occupancy = ingest_occupancy(inputs.occupancy, schedules, as_of).table
    return Stored(routes, operators, schedules, occupancy)


def stored_from_dir(spark: SparkSession, base_dir: str, as_of=None) -> Stored:
    return build_stored(read_inputs(spark, base_dir), as_of)


STORED_TABLES = ("routes", "operators", "schedules", "occupancy")
_MATERIALIZED: dict = {}


def _input_signature(spark: SparkSession, base_dir: str) -> tuple:
    """Size, number of files and modification time of each raw table, on any file system."""
    signature = []
    for name in STORED_TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        total = files.getContentSummary(path)
        signature.append((total.getLength(), total.getFileCount(), files.getFileStatus(path).getModificationTime()))
    return tuple(signature)


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_and_write(inputs: Inputs, location: str, as_of=None) -> Stored:
    """Run the batch load in dependency order, writing each table below
    ``location`` before the next step reads it back, so no step recomputes
    the ones before it."""
    routes = _write_read(load_routes(inputs.routes, as_of).table, f"{location}/routes")
    operators = _write_read(load_operators(inputs.operators, as_of).table, f"{location}/operators")
    # rows are clustered by the columns reports filter on, so Parquet row-group
    # statistics let those scans skip most of the files' data
    schedules = _write_read(
        ingest_schedules(inputs.schedules, routes, operators, as_of).table.sortWithinPartitions("date"),
        f"{location}/schedules",
    )
    occupancy = _write_read(
        ingest_occupancy(inputs.occupancy, schedules, as_of).table.sortWithinPartitions("landed_at"),
        f"{location}/occupancy",
    )
    return Stored(routes, operators, schedules, occupancy)


def materialized_stored(spark: SparkSession, base_dir: str, as_of=None) -> Stored:
    """The stored tables, built once per session and input version.

    The batch load is written once to a fresh folder below the shared one, and
    later jobs in the session read the written tables, so each report starts
    from stored data rather than re-running the load. Changed inputs are
    loaded again.
    """
    configure_session(spark)
    key = (spark.sparkContext.applicationId, checkpoint_root(spark), base_dir, as_of_text(as_of), _input_signature(spark, base_dir))
    cached = _MATERIALIZED.get(key)
    if cached is not None:
        return cached
    built = load_and_write(read_inputs(spark, base_dir), scratch_path(spark, "stored"), as_of)
    _MATERIALIZED[key] = built
    return built


def facts(stored: Stored) -> DataFrame:
    """Stored snapshots joined to their schedules (inactive ones included).

    Every stored snapshot has a stored schedule, so the inner join keeps all
    of them. The schedule side is one row per schedule_id; adaptive execution
    broadcasts it when small, else splits the hot shuttle partition.
    """
    sched = stored.schedules.select(
        "schedule_id",
        "route_id",
        "operator_id",
        "departure_time",
        "date",
        F.col("is_active").alias("schedule_active"),
    )
    return stored.occupancy.join(sched, "schedule_id", "inner")


from seatflow.plans.stored_sql import (
    INGEST_SCHEDULES_SQL,
    LOAD_OPERATORS_SQL,
    LOAD_ROUTES_SQL,
    QUARANTINE_OCCUPANCY_SQL,
    QUARANTINE_SCHEDULES_SQL,
    STORED_TABLES_SQL,
    sql_feed_time,
    stored_tables_sql,
)

__all__ = [
    "INGEST_SCHEDULES_SQL",
    "LOAD_OPERATORS_SQL",
    "LOAD_ROUTES_SQL",
    "QUARANTINE_OCCUPANCY_SQL",
    "QUARANTINE_SCHEDULES_SQL",
    "STORED_TABLES_SQL",
    "Stored",
    "build_stored",
    "facts",
    "sql_feed_time",
    "stored_from_dir",
    "stored_tables_sql",
]
