"""Batch jobs, with one package per domain.

Each module defines DataFrame transformations, and `@job` entry points that run them on a directory of input tables.
Each package's `expected_sql` holds equivalent DuckDB queries, which the tests use to compute expected results.
"""
