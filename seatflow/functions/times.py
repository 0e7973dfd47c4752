"""Feed time parsing and time arithmetic as native column expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatflow.config import as_of_text

# ISO-8601 as the producers write it: date 'T' time, an optional 1-6 digit
# fraction, then optionally 'Z' or a +HH:MM / -HH:MM offset.
ISO_FEED_TIME = r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_time(c) -> Column:
    """Text to a UTC timestamp; anything off the ISO form above becomes null.

    A value without a zone is UTC; an offset is converted to UTC. Out-of-range
    fields (hour 24, 30 February) are null rather than an error.
    """
    s = _col(c)
    zoned = F.when(s.rlike(_HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_FEED_TIME), zoned.try_cast("timestamp"))


def parse_feed_date(c) -> Column:
    """'yyyy-MM-dd' text to a date, else null."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE), s.try_cast("date"))


def ts_lit(as_of: str | datetime | None) -> Column:
    """A UTC timestamp literal (the session zone is UTC)."""
    return F.lit(as_of_text(as_of)).cast("timestamp")


def hours_between(later, earlier) -> Column:
    """(later - earlier) in fractional hours, from microsecond epochs."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def midnight_days_before(as_of, days: int) -> Column:
    """Midnight of (the date of as_of minus ``days`` days)."""
    return F.date_sub(F.to_date(ts_lit(as_of)), int(days)).cast("timestamp")


def instant_days_before(as_of, days: int) -> Column:
    """as_of minus ``days`` whole days, to the microsecond."""
    return ts_lit(as_of) - F.make_dt_interval(F.lit(int(days)))
