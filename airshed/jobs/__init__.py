"""Runnable jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the tables as ``<name>.parquet``. Jobs read the
tables, run the library's operators and return lazily; nothing is collected.
Some jobs also carry DuckDB SQL (``*_SQL`` constants) that states the same
result independently; the test suite compares the two.
"""
