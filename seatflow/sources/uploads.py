"""Typed records out of feed files that are held whole in a table.

Files are parsed as VARIANT values, so each field is converted on its own: a
field of the wrong type becomes null and spoils neither its record nor others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatflow.sources.feeds import FEEDS

#: A text that holds just a number.
NUMBER = r"^[+-]?\d+(\.\d*)?([eE][+-]?\d+)?\z"

#: The fields of either feed's records, in the order of the result.
FIELDS = {
    "schedule_id": "bigint",
    "route_id": "bigint",
    "operator_id": "bigint",
    "departure_time": "string",
    "arrival_time": "string",
    "date": "string",
    "route_info": {"origin": "string", "destination": "string", "distance_km": "double"},
    "seat_type": "string",
    "total_seats": "int",
    "occupied_seats": "int",
    "fare": "double",
    "timestamp": "string",
    "occupancy_rate": "double",
}


def field(record: Column, path: str, kind: str) -> Column:
    """A field as text, or as a number where it is one or a text of one; else null.

    A number with a fraction is no whole number and null in a field of those.
    """
    text = F.try_variant_get(record, path, "string")
    if kind == "string":
        return text
    number = F.when(text.rlike(NUMBER), text)
    if kind == "double":
        return number.try_cast("double")
    exact = number.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact).try_cast(kind)


def unpack_feed_files(files: DataFrame) -> DataFrame:
    """One row per record of the readable feed files in ``files`` (file_id, source_file, landed_at, content).

    A file is readable if its name is that of a feed, its content is JSON and
    has the feed's array of records. ``record_index`` is the position in that
    array; an element that is null or no object keeps its position and has
    null fields. Nothing is validated, and repeated records stay.
    """
    frames = []
    for feed, (glob, array_key, _) in FEEDS.items():
        name = "^" + glob.replace(".", r"\.").replace("*", ".*") + "$"
        records = F.try_variant_get(F.try_parse_json("content"), f"$.{array_key}", "array<variant>")
        named = files.filter(F.col("source_file").rlike(name))
        frames.append(named.select("file_id", "source_file", "landed_at", F.lit(feed).alias("feed"), F.posexplode(records).alias("record_index", "record")))
    record = F.col("record")
    info = FIELDS["route_info"]
    parts = F.struct(*(field(record, f"$.route_info.{n}", k).alias(n) for n, k in info.items()))
    held = F.schema_of_variant(F.try_variant_get(record, "$.route_info", "variant")).startswith("OBJECT")
    columns = [(F.when(held, parts) if n == "route_info" else field(record, f"$.{n}", k)).alias(n) for n, k in FIELDS.items()]
    return frames[0].unionByName(frames[1]).select("file_id", "record_index", "source_file", "landed_at", "feed", *columns)
