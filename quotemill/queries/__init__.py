"""Predefined queries and jobs over a directory of exported tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a
new directory under ``spark.checkpoint.dir`` and never write to ``data_dir``.

Each constant ending in ``_SQL`` is a DuckDB reference implementation of the query above it, over
the same tables. It favours readability over performance, and tests assert that the results match.
"""
