"""Cleaning and validating the schedule and occupancy feeds.

A feed record is one file position (``source_file``, ``record_index``); a
position delivered twice is one record. Each record is tagged with every rule
it breaks in one narrow projection, so the stored rows, the quarantined rows
and the issue counts all come from the same tagged frame.

Skew notes. Removing repeated deliveries is an aggregation on the position,
which Spark pre-aggregates before the shuffle, so a large group of copies
shrinks map-side. The schedule check of occupancy is a left join on
schedule_id with the records on the streamed side, where one shuttle schedule
may carry a large share of all rows: adaptive execution either broadcasts the
stored schedule ids (when they prove small at run time) or splits the hot
partition of the sort-merge join. Choosing the stored record of a schedule
is a ``min_by`` aggregation, also partial.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.config import FEED_RULES, SEAT_TYPES, FeedRules
from seatflow.functions.numeric import half_up
from seatflow.functions.times import parse_feed_date, parse_feed_time, ts_lit
from seatflow.operators.merge import insert_if_absent
from seatflow.operators.numbering import number_in_order
from seatflow.operators.rules import failed, reasons

POSITION = ["source_file", "record_index"]

SCHEDULE_COLUMNS = [
    "schedule_id",
    "route_id",
    "operator_id",
    "departure_time",
    "arrival_time",
    "date",
    "source_file",
    "is_active",
    "created_at",
    "updated_at",
]
# Lineage kept in the stored schedules beyond the published columns.
SCHEDULE_LINEAGE = ["record_index", "landed_at"]

OCCUPANCY_COLUMNS = [
    "source_file",
    "record_index",
    "id",
    "schedule_id",
    "seat_type",
    "total_seats",
    "occupied_seats",
    "fare",
    "occupancy_rate",
    "timestamp",
    "created_at",
]
OCCUPANCY_LINEAGE = ["landed_at"]


@dataclass(frozen=True)
class IngestResult:
    """Rows to append to the stored table, rejected records, and all tagged records."""

    table: DataFrame
    rejects: DataFrame
    tagged: DataFrame


def distinct_positions(raw: DataFrame) -> DataFrame:
    """One row per file position; repeated deliveries of a position are copies."""
    return raw.dropDuplicates(POSITION)


# ---------------------------------------------------------------- schedules


def parse_schedules(raw: DataFrame) -> DataFrame:
    """Distinct positions with parsed times and service date."""
    return distinct_positions(raw).select(
        "source_file",
        "record_index",
        "landed_at",
        "schedule_id",
        "route_id",
        "operator_id",
        parse_feed_time("departure_time").alias("departure_time"),
        parse_feed_time("arrival_time").alias("arrival_time"),
        parse_feed_date("date").alias("date"),
    )


def schedule_record_rules(parsed: DataFrame) -> dict:
    """The record-level rules, independent of any stored table."""
    dep, arr = F.col("departure_time"), F.col("arrival_time")
    return {
        "missing_id": F.col("schedule_id").isNull() | F.col("route_id").isNull() | F.col("operator_id").isNull(),
        "bad_time": dep.isNull() | arr.isNull(),
        "arrival_not_after_departure": arr <= dep,
    }


def _key_known(df: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: true when the non-null ``key`` exists in ``parent``.

    A left join keeps every record on the streamed side; a hot key (or many
    null keys) makes one large partition there, which adaptive execution
    splits, or the join is broadcast when the parent proves small.
    """
    ids = parent.select(key).distinct().withColumn(flag, F.lit(True))
    return df.join(ids, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def tag_schedules(raw: DataFrame, routes: DataFrame, operators: DataFrame) -> DataFrame:
    """Parsed schedule records with ``reasons`` (without duplicate_key)."""
    parsed = parse_schedules(raw)
    checked = _key_known(parsed, routes, "route_id", "_route_known")
    checked = _key_known(checked, operators, "operator_id", "_operator_known")
    rules = schedule_record_rules(checked)
    rules["unknown_route"] = F.col("route_id").isNotNull() & ~F.col("_route_known")
    rules["unknown_operator"] = F.col("operator_id").isNotNull() & ~F.col("_operator_known")
    return checked.withColumn("reasons", reasons(**rules)).drop("_route_known", "_operator_known")


def ingest_schedules(
    raw: DataFrame,
    routes: DataFrame,
    operators: DataFrame,
    as_of=None,
    current: DataFrame | None = None,
) -> IngestResult:
    """Store one row per schedule_id from its accepted records.

    The winner among a schedule's accepted records is the smallest
    (source_file, record_index) -- a partial aggregation, so a schedule sent
    many times never lands in one task whole. Schedule ids already in
    ``current`` are not inserted again. Every other position goes to the
    rejects with all its reasons, or with ``duplicate_key`` alone when another
    record of its schedule was stored.
    """
    tagged = tag_schedules(raw, routes, operators)
    accepted = tagged.filter(F.size("reasons") == 0)
    cols = ["schedule_id", "route_id", "operator_id", "departure_time", "arrival_time", "date", "source_file", "record_index", "landed_at"]
    winners = (
        accepted.groupBy("schedule_id")
        .agg(F.min_by(F.struct(*cols), F.struct(*POSITION)).alias("_w"))
        .select("_w.*")
    )
    stamp = ts_lit(as_of)
    table = insert_if_absent(winners, current, "schedule_id").select(
        "schedule_id",
        "route_id",
        "operator_id",
        "departure_time",
        "arrival_time",
        "date",
        "source_file",
        F.lit(True).alias("is_active"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
        *SCHEDULE_LINEAGE,
    )
    return IngestResult(table, schedule_rejects(tagged, table, *([] if current is None else [current])), tagged)


def schedule_rejects(tagged: DataFrame, *stored: DataFrame) -> DataFrame:
    """Records that none of the ``stored`` tables holds, with all reasons, or ``duplicate_key`` if they break no rule."""
    others = tagged.filter(F.size("reasons") == 0)
    for table in stored:
        others = others.join(table.select(*POSITION), POSITION, "left_anti")
    duplicates = others.withColumn("reasons", F.array(F.lit("duplicate_key")))
    rejects = tagged.filter(F.size("reasons") > 0).unionByName(duplicates)
    return rejects.select("source_file", "record_index", "schedule_id", "reasons")


# ---------------------------------------------------------------- occupancy


def parse_occupancy(raw: DataFrame) -> DataFrame:
    """Distinct positions with the parsed snapshot time and capped seat count."""
    return occupancy_fields(distinct_positions(raw))


def occupancy_fields(records: DataFrame) -> DataFrame:
    """Records with the parsed snapshot time and capped seat count."""
    total, occupied = F.col("total_seats"), F.col("occupied_seats")
    return records.select(
        "source_file",
        "record_index",
        "landed_at",
        "schedule_id",
        "seat_type",
        "total_seats",
        occupied.alias("raw_occupied_seats"),
        F.when(failed(occupied > total), total).otherwise(occupied).alias("occupied_seats"),
        "fare",
        parse_feed_time("timestamp").alias("timestamp"),
    )


def fare_out_of_range(fare, rules: FeedRules = FEED_RULES):
    """Null, NaN, at or below the low bound, or at or above the high bound."""
    f = F.col(fare) if isinstance(fare, str) else fare
    return f.isNull() | F.isnan(f) | (f <= F.lit(rules.fare_low)) | (f >= F.lit(rules.fare_high))


def occupancy_record_rules(df: DataFrame, rules: FeedRules = FEED_RULES) -> dict:
    total, occupied = F.col("total_seats"), F.col("occupied_seats")
    return {
        "invalid_fare": fare_out_of_range("fare", rules),
        "incomplete": (
            F.col("schedule_id").isNull()
            | F.col("seat_type").isNull()
            | total.isNull()
            | occupied.isNull()
            | F.col("timestamp").isNull()
        ),
        "invalid_seats": failed(total <= 0) | failed(occupied < 0),
    }


def tag_occupancy(raw: DataFrame, schedules: DataFrame, rules: FeedRules = FEED_RULES) -> DataFrame:
    """Parsed occupancy records with every reason they are set aside."""
    return tag_snapshots(parse_occupancy(raw), schedules, rules)


def tag_snapshots(parsed: DataFrame, schedules: DataFrame, rules: FeedRules = FEED_RULES) -> DataFrame:
    """``tag_occupancy`` for records that are parsed already."""
    checked = _key_known(parsed, schedules, "schedule_id", "_schedule_known")
    record_rules = occupancy_record_rules(checked, rules)
    record_rules["unknown_schedule"] = F.col("schedule_id").isNotNull() & ~F.col("_schedule_known")
    return checked.withColumn("reasons", reasons(**record_rules)).drop("_schedule_known")


def normalize_seat_type(c) -> F.Column:
    """Anything but exactly regular, premium or sleeper becomes regular."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.isin(*SEAT_TYPES), s).otherwise(F.lit("regular"))


# A snapshot id packs the feed file's number above the record's position in
# the file; record_index is a non-negative 32-bit int, so ids never collide.
INDEX_BITS = 31


def number_files(records: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """(source_file, file_no): a dense number per feed file.

    New files are numbered after those in ``current`` (a stored registry of
    the same shape), in landing order, then by name, so numbers already given
    never change. The numbering runs over one row per file, not per record,
    and is distributed (``number_in_order``).
    """
    files = records.groupBy("source_file").agg(F.min("landed_at").alias("_landed"))
    base = None
    if current is not None:
        files = files.join(current.select("source_file"), "source_file", "left_anti")
        files = files.crossJoin(current.agg(F.coalesce(F.max("file_no"), F.lit(0)).cast("long").alias("_base")))
        base = F.col("_base")
    return number_in_order(files, ["_landed", "source_file"], F.to_date("_landed"), "file_no", base).select("source_file", "file_no")


def snapshot_id(file_no="file_no", record_index="record_index") -> F.Column:
    """A unique 64-bit identifier of a file position, the same on every rerun."""
    return F.shiftleft(F.col(file_no), INDEX_BITS) + F.col(record_index).cast("long")


def stored_snapshots(accepted: DataFrame, as_of=None, file_numbers: DataFrame | None = None) -> DataFrame:
    """Project accepted records to the stored occupancy layout.

    ``file_numbers`` maps source_file to file_no (``number_files``); by
    default the accepted records' own files are numbered.
    """
    numbers = file_numbers if file_numbers is not None else number_files(accepted)
    accepted = accepted.join(numbers, "source_file", "left")
    return accepted.select(
        "source_file",
        "record_index",
        snapshot_id().alias("id"),
        "schedule_id",
        normalize_seat_type("seat_type").alias("seat_type"),
        "total_seats",
        "occupied_seats",
        half_up("fare", 2).alias("fare"),
        F.try_divide(F.col("occupied_seats").cast("double"), F.col("total_seats")).alias("occupancy_rate"),
        "timestamp",
        ts_lit(as_of).alias("created_at"),
        *OCCUPANCY_LINEAGE,
    )


def ingest_occupancy(
    raw: DataFrame,
    schedules: DataFrame,
    as_of=None,
    current: DataFrame | None = None,
    rules: FeedRules = FEED_RULES,
    file_numbers: DataFrame | None = None,
) -> IngestResult:
    """Store every accepted snapshot record; quarantine the rest.

    Order of the rules: the fare range (null and NaN fail), then occupied is
    capped at total, then completeness and seat counts, then the schedule
    must be stored. No deduplication beyond repeated deliveries of a position:
    equal records at different positions are separate snapshots.
    ``file_numbers`` is the file registry that snapshot ids are built from;
    by default the given records' files are numbered afresh.
    """
    tagged = tag_occupancy(raw, schedules, rules)
    accepted = tagged.filter(F.size("reasons") == 0)
    numbers = file_numbers if file_numbers is not None else number_files(raw)
    table = stored_snapshots(accepted, as_of, numbers)
    if current is not None:
        table = insert_if_absent(table, current, POSITION)
    rejects = tagged.filter(F.size("reasons") > 0).select("source_file", "record_index", "schedule_id", "reasons")
    return IngestResult(table, rejects, tagged)
