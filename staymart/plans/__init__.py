"""Jobs and reports, organized by subject area.

In each area, the modules take and return DataFrames. ``queries`` runs them on a data directory, and
``sql`` provides independent DuckDB reference queries that the tests compare against.
"""
