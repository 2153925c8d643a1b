"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the Parquet tables described in ``hitmill.sources.dataset``. Queries that write
data or run a stream use a new directory under ``spark.checkpoint.dir``.

Each ``x_sql`` module provides DuckDB SQL reference implementations for module ``x``. The tests
compare their results with those of the Spark queries.
"""
