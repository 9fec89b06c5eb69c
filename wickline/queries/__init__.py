"""Predefined queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its output
to a new scratch directory. The ``*_sql`` modules define the equivalent queries in DuckDB SQL.
"""
