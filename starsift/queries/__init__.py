"""Predefined queries, each taking a SparkSession and a directory of input tables.

The directory contains one ``<name>.parquet`` per table. Queries that write output use a temporary
directory that is deleted when the application exits; use ``starsift.jobs`` to persist the output.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query holds the
equivalent DuckDB SQL, and the tests check that both return the same result.
"""
