"""Named queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that wrap a job or stream
write to a scratch directory and return the stored output. Companion ``*_sql`` modules define
equivalent DuckDB queries, which the tests use as a reference.
"""
