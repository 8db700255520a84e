"""Predefined queries over a directory of Parquet tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Where the result can be expressed in plain SQL, an
adjacent ``*_SQL`` constant holds the equivalent DuckDB query, which the tests use as the reference.
"""
