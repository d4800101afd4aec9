"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory is never modified. Jobs that write take a ``location`` for their copy of the store. By
default they use the cluster's shared directory, where results last for the lifetime of the application.

Each module has a companion ``_sql`` module with independent DuckDB reference queries, which the tests
use to verify the results.
"""
