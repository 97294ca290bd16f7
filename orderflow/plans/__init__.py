"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

Each runs operators and jobs on a directory of exported tables (see ``orderflow.sources.tables``).
The exports are read-only: queries write any output to a new scratch directory.

A constant ending in ``_SQL`` is the DuckDB reference implementation of the query above it. The
tests compare their results.
"""
