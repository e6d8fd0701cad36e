"""Predefined queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that run a job use a new scratch warehouse and return the job's output, so the input directory is
never modified. The `sql` directory contains the equivalent DuckDB queries used by the tests.
"""
