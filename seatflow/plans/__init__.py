"""Whole jobs: the stored tables, batch and SQL entry points."""
