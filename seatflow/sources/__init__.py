"""Scans of the raw inputs, JSON feed files and stored tables; sinks."""
