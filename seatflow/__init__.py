"""seatflow: seat-occupancy analytics and demand-based fare pricing for intercity
coach operations, built on Spark DataFrames, Spark SQL and Structured Streaming.

Every public function maps DataFrames to DataFrames (or writes them); nothing is
collected to the driver to be computed there.
"""

from seatflow.session import configure_session

__all__ = ["configure_session"]
