"""The raw inputs of a coach operation, as landed Parquet tables.

``routes`` and ``operators`` are the metadata files; ``schedules`` and
``occupancy`` hold one row per record of a landed feed file, identified by its
file position (``source_file``, ``record_index``) and stamped with the file's
``landed_at``. The remaining tables are the stored data-quality log, fare
quote requests and change requests for routes and operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatflow.session import configure_session

INPUT_TABLES = (
    "routes",
    "operators",
    "schedules",
    "occupancy",
    "quality_log",
    "quote_requests",
    "route_changes",
    "operator_changes",
)

# Name of the column that carries the row order of a metadata file.
ROW_ORDER = "_row_order"


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one input table; metadata tables get their file row order."""
    configure_session(spark)
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    if name in ("routes", "operators"):
        df = df.withColumn(
            ROW_ORDER,
            F.struct(F.col("_metadata.file_name").alias("f"), F.col("_metadata.row_index").alias("i")),
        )
    return df


@dataclass(frozen=True)
class Inputs:
    """Lazy scans of every raw input table below one directory."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_input(self.spark, self.base_dir, name)
        raise AttributeError(name)


def read_inputs(spark: SparkSession, base_dir: str) -> Inputs:
    return Inputs(spark, base_dir)
