"""Predefined queries over a data directory containing the standard tables as ``<name>.parquet``.

Each query takes a SparkSession and that directory and returns a DataFrame. Queries that wrap a job
run it end to end, writing to a new location in the shared checkpoint directory. To keep a job's
output, run it through :mod:`starsift.jobs` or the command line.

Each module has a companion ``_sql`` module with equivalent DuckDB queries for the tests.
"""
