"""Predefined reports and dry runs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables and is treated as read-only. Queries that run a job use a
scratch warehouse and return the job's output. Most queries have a matching ``_SQL`` constant with
an equivalent DuckDB query, and the tests compare the two results.
"""
