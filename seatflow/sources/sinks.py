"""Writing and reading stored tables, as Parquet folders or over JDBC.

A target is either a folder path or a ``jdbc:`` URL with a table name.
Parquet writes can be partitioned (for example occupancy by load date) so
that date filters prune files. JDBC reads of large tables take a numeric
partition column and bounds so executors read slices in parallel.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from seatflow.plans.batch import read_existing

log = logging.getLogger(__name__)


def write_table(
    df: DataFrame,
    target: str,
    table: str | None = None,
    mode: str = "append",
    partition_by: list[str] | None = None,
    jdbc_options: dict | None = None,
) -> None:
    """Append (or write with ``mode``) ``df`` to a folder or a JDBC table."""
    if target.startswith("jdbc:"):
        if not table:
            raise ValueError("a JDBC target needs a table name")
        writer = df.write.mode(mode)
        for k, v in (jdbc_options or {}).items():
            writer = writer.option(k, v)
        writer.jdbc(target, table)
        return
    path = f"{target.rstrip('/')}/{table}" if table else target
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(
    spark: SparkSession,
    target: str,
    table: str | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
    jdbc_options: dict | None = None,
) -> DataFrame:
    """Scan a stored table from a folder or over JDBC (in parallel slices)."""
    if target.startswith("jdbc:"):
        reader = spark.read
        for k, v in (jdbc_options or {}).items():
            reader = reader.option(k, v)
        if partition_column:
            return reader.jdbc(target, table, partition_column, lower, upper, partitions)
        return reader.jdbc(target, table)
    path = f"{target.rstrip('/')}/{table}" if table else target
    return spark.read.parquet(path)


def append_new(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append rows whose key is not yet stored at ``path``; returns those rows."""
    existing = read_existing(df.sparkSession, path)
    new = df if existing is None else df.join(existing.select(*keys).distinct(), keys, "left_anti")
    new.write.mode("append").parquet(path)
    return new


def record_pricing_results(results: DataFrame, path: str) -> DataFrame:
    """Append served quotes (unrounded) to the pricing results table.

    Keyed by ``request_id``, so recording the same requests twice leaves one
    row each. A failed write is logged and the quotes are still returned.
    """
    try:
        append_new(results, path, ["request_id"])
    except Exception as exc:  # the quotes stay usable when the log write fails
        log.warning("could not record pricing results at %s: %s", path, exc)
    return results


def write_quality_log(issues: DataFrame, path: str) -> DataFrame:
    """Append issues to the data-quality log, keyed by (record_id, issue_type).

    Nothing is written when there are no new issues; a batch logged twice
    adds its issues once.
    """
    existing = read_existing(issues.sparkSession, path)
    keys = ["record_id", "issue_type"]
    new = issues if existing is None else issues.join(existing.select(*keys).distinct(), keys, "left_anti")
    if not new.isEmpty():
        new.write.mode("append").parquet(path)
    return new
