"""Structured Streaming jobs: incremental feed loading, per-route statistics,
hourly statistics, per-file quality issues and quote pricing."""
