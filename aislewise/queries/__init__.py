"""Predefined queries over a data directory. Each is a function ``(spark, data_dir) -> DataFrame``.

The directory holds the inputs of :mod:`aislewise.sources.tables` as ``<name>.parquet``. Queries
that run a publishing or streaming job write to a scratch directory; call the job directly to
persist its tables.

Each module has a companion ``<module>_sql`` with unoptimized reference implementations in DuckDB
SQL. The tests validate the queries against them.
"""
