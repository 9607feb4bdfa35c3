"""Predefined queries on a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

They connect the tables in ``tallyline.sources.tables`` to operators, jobs and streams. All writes
go to new paths in the shared scratch directory. Each query module has a matching ``*_sql`` module
with equivalent DuckDB SQL, which the tests use as a reference.
"""
