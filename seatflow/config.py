"""Thresholds, tariffs and defaults, kept in one place as frozen dataclasses."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# The moment the stored tables are loaded, unless a caller passes another.
DEFAULT_AS_OF = "2024-05-20 00:00:00"

SEAT_TYPES = ("regular", "premium", "sleeper")


def as_of_text(as_of: str | datetime | None) -> str:
    """Normalise an ``as_of`` argument to 'yyyy-MM-dd HH:mm:ss[.ffffff]' (UTC)."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, datetime):
        if as_of.tzinfo is not None:
            from datetime import timezone

            as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
        return as_of.isoformat(sep=" ")
    text = str(as_of).strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    datetime.fromisoformat(text)  # raises ValueError on a malformed argument
    return text


@dataclass(frozen=True)
class FeedRules:
    """Cleaning rules of the occupancy feed: fares strictly inside (lo, hi)."""

    fare_low: float = 1.0
    fare_high: float = 100000.0


@dataclass(frozen=True)
class ModelTariff:
    """The model formula: tapered distance tariff and multiplicative factors."""

    rate_per_km: dict = field(default_factory=lambda: {"regular": 2.5, "premium": 3.5, "sleeper": 4.0})
    unknown_rate_per_km: float = 2.5
    # taper on the whole distance: up to 200 km, up to 400 km, beyond
    taper: tuple = ((200.0, 1.0), (400.0, 0.9), (None, 0.8))
    high_occupancy: float = 0.8
    low_occupancy: float = 0.3
    high_slope: float = 2.5
    low_slope: float = 0.67
    peak_hours: tuple = (7, 8, 9, 17, 18, 19)
    off_peak_hours: tuple = (22, 23, 0, 1, 2, 3, 4, 5)
    peak_factor: float = 1.15
    off_peak_factor: float = 0.9
    last_minute_hours: float = 2.0
    last_minute_factor: float = 1.2
    early_hours: float = 168.0
    early_factor: float = 0.95
    long_sleeper_km: float = 500.0
    long_sleeper_factor: float = 1.1
    short_premium_km: float = 100.0
    short_premium_factor: float = 0.95
    min_multiplier: float = 0.7
    max_multiplier: float = 2.5
    rounding_step: float = 5.0
    model_version: str = "heuristic_v1"


@dataclass(frozen=True)
class QuoteTariff:
    """The served quote formula: flat tariff, unrounded factors, 0.9-2.0 bounds."""

    regular_per_km: float = 2.5
    other_per_km: float = 3.5
    min_multiplier: float = 0.9
    max_multiplier: float = 2.0
    base_confidence: float = 0.8
    last_minute_bonus: float = 0.1
    limited_history_points: int = 10
    limited_history_factor: float = 0.8
    history_depth: int = 50
    model_version: str = "heuristic_v1"


FEED_RULES = FeedRules()
MODEL_TARIFF = ModelTariff()
QUOTE_TARIFF = QuoteTariff()
