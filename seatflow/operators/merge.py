"""Keyed merges: insert-if-absent loads and change-request upserts.

Parquet tables cannot be merged in place, so every merge returns a new
snapshot that the caller writes to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.operators.numbering import number_in_order
from seatflow.operators.rules import bad_name, not_positive, text_length_over
from seatflow.plans.stored_sql import STORED_TABLES_SQL


def insert_if_absent(incoming: DataFrame, current: DataFrame | None, key: str | list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not already stored in ``current``.

    ``incoming`` must already hold one row per key. Returns only the rows to
    append; the stored table is the union of both.

    The stored keys are first cut down to those of the incoming rows with a
    semi join, which can broadcast the (usually small) incoming key set and
    stream the stored table without shuffling it; the anti join then pairs
    two small sides.
    """
    if current is None:
        return incoming
    keys = [key] if isinstance(key, str) else list(key)
    existing = current.select(*keys).join(incoming.select(*keys).distinct(), keys, "left_semi")
    return incoming.join(existing, keys, "left_anti")


def _number_new_keys(new_keys: DataFrame, order_col: str, id_col: str, current: DataFrame, current_id: str) -> DataFrame:
    """New surrogate ids: max stored id + 1, + 2, ... in ``order_col`` order.

    The stored table contributes one aggregated maximum, never its rows; the
    new keys are numbered in a distributed way (``number_in_order``).
    """
    base = current.agg(F.coalesce(F.max(current_id), F.lit(0)).cast("long").alias("_base"))
    return number_in_order(new_keys.crossJoin(base), [order_col], F.shiftright(order_col, 16), id_col, F.col("_base")).drop("_base")


def pending_changes(changes: DataFrame, applied: DataFrame | None) -> DataFrame:
    """Change requests whose ``seq`` has not been applied yet.

    Upserts record the sequence numbers they applied next to the snapshot
    they write; passing that log back makes re-applying the same changes a
    no-op, so a retried or repeated run gives the same snapshot.
    """
    return changes if applied is None else changes.join(applied.select("seq").distinct(), "seq", "left_anti")


def upsert_routes(current: DataFrame, changes: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Apply route change requests, keyed exactly on (origin, destination).

    A valid change has both names 1-100 characters and a positive distance.
    An existing pair (lowest route_id when stored twice) takes the latest
    valid change's distance and ``updated_at`` = its ``changed_at``. A new pair
    is inserted with ``created_at`` from its first valid change, distance and
    ``updated_at`` from its latest (null when there was only one). New ids
    follow the stored maximum in order of each pair's first valid ``seq``.
    Returns the full new snapshot. Changes whose ``seq`` is in ``applied``
    are skipped.
    """
    valid = pending_changes(changes, applied).filter(
        ~(bad_name(F.col("origin")) | bad_name(F.col("destination")) | not_positive(F.col("distance_km")))
    )
    per_key = valid.groupBy("origin", "destination").agg(
        F.min("seq").alias("first_seq"),
        F.max_by("distance_km", "seq").alias("new_distance"),
        F.max_by("changed_at", "seq").alias("last_changed"),
        F.min_by("changed_at", "seq").alias("first_changed"),
        F.count(F.lit(1)).alias("n_changes"),
    )
    target = current.groupBy("origin", "destination").agg(F.min("route_id").alias("target_id"))
    matched = per_key.join(target, ["origin", "destination"], "inner")
    updated = (
        current.join(
            matched.select(F.col("target_id").alias("route_id"), "new_distance", "last_changed"),
            "route_id",
            "left",
        )
        .select(
            "route_id",
            "origin",
            "destination",
            F.coalesce("new_distance", "distance_km").alias("distance_km"),
            "created_at",
            F.when(F.col("last_changed").isNotNull(), F.col("last_changed"))
            .otherwise(F.col("updated_at"))
            .alias("updated_at"),
        )
    )
    fresh = per_key.join(target, ["origin", "destination"], "left_anti")
    inserted = _number_new_keys(fresh, "first_seq", "route_id", current, "route_id").select(
        "route_id",
        "origin",
        "destination",
        F.col("new_distance").alias("distance_km"),
        F.col("first_changed").alias("created_at"),
        F.when(F.col("n_changes") > 1, F.col("last_changed")).alias("updated_at"),
    )
    return updated.unionByName(inserted)


def upsert_operators(current: DataFrame, changes: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Apply operator change requests, keyed exactly on name.

    A valid change has a 1-100 character name, an e-mail of at most 100 and a
    phone of at most 20 characters (nulls allowed). An existing name (lowest
    operator_id when stored twice) takes both contacts of its latest valid
    change, even null ones, and ``updated_at`` = that ``changed_at``; id,
    ``created_at`` and ``is_active`` stay. A new name is inserted active, with
    contacts from its latest change, ``created_at`` from its first and
    ``updated_at`` from its latest (null when there was only one). Returns the full new snapshot. Changes
    whose ``seq`` is in ``applied`` are skipped.
    """
    valid = pending_changes(changes, applied).filter(
        ~(
            bad_name(F.col("name"))
            | F.coalesce(text_length_over(F.col("contact_email"), 100), F.lit(False))
            | F.coalesce(text_length_over(F.col("contact_phone"), 20), F.lit(False))
        )
    )
    per_key = valid.groupBy("name").agg(
        F.min("seq").alias("first_seq"),
        F.max_by(F.struct("contact_email", "contact_phone", "changed_at"), "seq").alias("last"),
        F.min_by("changed_at", "seq").alias("first_changed"),
        F.count(F.lit(1)).alias("n_changes"),
    )
    target = current.groupBy("name").agg(F.min("operator_id").alias("target_id"))
    matched = per_key.join(target, "name", "inner").select(
        F.col("target_id").alias("operator_id"), F.lit(True).alias("_matched"), "last"
    )
    updated = current.join(matched, "operator_id", "left").select(
        "operator_id",
        "name",
        F.when(F.col("_matched"), F.col("last.contact_email")).otherwise(F.col("contact_email")).alias("contact_email"),
        F.when(F.col("_matched"), F.col("last.contact_phone")).otherwise(F.col("contact_phone")).alias("contact_phone"),
        "is_active",
        "created_at",
        F.when(F.col("_matched"), F.col("last.changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    fresh = per_key.join(target, "name", "left_anti")
    inserted = _number_new_keys(fresh, "first_seq", "operator_id", current, "operator_id").select(
        "operator_id",
        "name",
        F.col("last.contact_email").alias("contact_email"),
        F.col("last.contact_phone").alias("contact_phone"),
        F.lit(True).alias("is_active"),
        F.col("first_changed").alias("created_at"),
        F.when(F.col("n_changes") > 1, F.col("last.changed_at")).alias("updated_at"),
    )
    return updated.unionByName(inserted)


def apply_changes(
    spark, current_path: str, changes: DataFrame, new_path: str, kind: str, applied_path: str | None = None
) -> DataFrame:
    """Write the snapshot after applying ``changes`` to a new location.

    ``kind`` is ``routes`` or ``operators``. The snapshot goes to
    ``new_path/table`` and the applied sequence numbers (earlier ones plus
    this run's) to ``new_path/applied``; pass that folder as
    ``applied_path`` next time.
    """
    upsert = {"routes": upsert_routes, "operators": upsert_operators}[kind]
    current = spark.read.parquet(current_path)
    applied = spark.read.parquet(applied_path) if applied_path else None
    snapshot = upsert(current, changes, applied)
    snapshot.write.mode("errorifexists").parquet(f"{new_path}/table")
    done = changes.select("seq") if applied is None else changes.select("seq").unionByName(applied.select("seq"))
    done.distinct().write.mode("errorifexists").parquet(f"{new_path}/applied")
    return spark.read.parquet(f"{new_path}/table")


# ------------------------------------------------------------------ SQL statements for tests
# DuckDB statements of both upserts applied to the stored tables as of the
# default load time, over the raw tables as views.


def _upsert_routes_sql() -> str:
    return f"""WITH {STORED_TABLES_SQL},
valid AS (SELECT seq, origin, destination, distance_km, timezone('UTC', changed_at) AS changed_at FROM route_changes
          WHERE length(origin) BETWEEN 1 AND 100 AND length(destination) BETWEEN 1 AND 100
            AND distance_km IS NOT NULL AND NOT isnan(distance_km) AND distance_km > 0),
per_key AS (SELECT origin, destination, min(seq) AS first_seq, arg_max(distance_km, seq) AS dist,
                   arg_max(changed_at, seq) AS last_at, arg_min(changed_at, seq) AS first_at, count(*) AS n
            FROM valid GROUP BY origin, destination),
target AS (SELECT origin, destination, min(route_id) AS tid FROM s_routes GROUP BY origin, destination),
matched AS (SELECT t.tid, p.dist, p.last_at FROM per_key p JOIN target t USING (origin, destination))
SELECT r.route_id, r.origin, r.destination, coalesce(m.dist, r.distance_km) AS distance_km, r.created_at,
       CASE WHEN m.tid IS NOT NULL THEN m.last_at ELSE r.updated_at END AS updated_at
FROM s_routes r LEFT JOIN matched m ON m.tid = r.route_id
UNION ALL
SELECT (SELECT max(route_id) FROM s_routes) + row_number() OVER (ORDER BY p.first_seq), p.origin, p.destination,
       p.dist, p.first_at, CASE WHEN p.n > 1 THEN p.last_at END
FROM per_key p ANTI JOIN target t USING (origin, destination)"""


def _upsert_operators_sql() -> str:
    return f"""WITH {STORED_TABLES_SQL},
valid AS (SELECT seq, name, contact_email, contact_phone, timezone('UTC', changed_at) AS changed_at
          FROM operator_changes
          WHERE length(name) BETWEEN 1 AND 100 AND coalesce(length(contact_email) <= 100, TRUE)
            AND coalesce(length(contact_phone) <= 20, TRUE)),
per_key AS (SELECT name, min(seq) AS first_seq, arg_max_null(contact_email, seq) AS email,
                   arg_max_null(contact_phone, seq) AS phone, arg_max(changed_at, seq) AS last_at,
                   arg_min(changed_at, seq) AS first_at, count(*) AS n
            FROM valid GROUP BY name),
target AS (SELECT name, min(operator_id) AS tid FROM s_operators GROUP BY name),
matched AS (SELECT t.tid, p.email, p.phone, p.last_at FROM per_key p JOIN target t USING (name))
SELECT o.operator_id, o.name,
       CASE WHEN m.tid IS NOT NULL THEN m.email ELSE o.contact_email END AS contact_email,
       CASE WHEN m.tid IS NOT NULL THEN m.phone ELSE o.contact_phone END AS contact_phone,
       o.is_active, o.created_at, CASE WHEN m.tid IS NOT NULL THEN m.last_at ELSE o.updated_at END AS updated_at
FROM s_operators o LEFT JOIN matched m ON m.tid = o.operator_id
UNION ALL
SELECT (SELECT max(operator_id) FROM s_operators) + row_number() OVER (ORDER BY p.first_seq), p.name, p.email,
       p.phone, TRUE, p.first_at, CASE WHEN p.n > 1 THEN p.last_at END
FROM per_key p ANTI JOIN target t USING (name)"""


UPSERT_ROUTES_SQL = _upsert_routes_sql()
UPSERT_OPERATORS_SQL = _upsert_operators_sql()
