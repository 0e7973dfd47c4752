"""Session settings the library relies on.

All timestamps in the feeds are naive UTC or carry an explicit offset, and every
hour-of-day rule is a UTC rule, so the session time zone is pinned to UTC.
Adaptive execution stays on: it turns sort-merge joins into broadcast joins
when a side proves small at run time, and splits skewed join partitions (the
occupancy feed has a hot shuttle schedule). It may also merge small partitions
of persisted tables; otherwise each step that reads one runs a task, and each
write adds a file, for every shuffle partition.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job in this library assumes."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so that the
    data survives the loss of an executor. If none is named, a session on one
    machine gets a temporary folder of its own, and any other raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    if context.master != "local" and not context.master.startswith("local["):
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    if context.applicationId not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="seatflow-")
    return _LOCAL_ROOTS[context.applicationId]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
