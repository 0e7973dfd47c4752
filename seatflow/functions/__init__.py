"""Column-expression helpers: parsing, rounding and exact means, all JVM-side."""

from seatflow.functions.numeric import exact_mean, half_up, mean_even, mean_half_up, py_round, round_to_step_even
from seatflow.functions.times import hours_between, parse_feed_date, parse_feed_time, ts_lit

__all__ = [
    "exact_mean",
    "half_up",
    "mean_even",
    "mean_half_up",
    "hours_between",
    "parse_feed_date",
    "parse_feed_time",
    "py_round",
    "round_to_step_even",
    "ts_lit",
]
