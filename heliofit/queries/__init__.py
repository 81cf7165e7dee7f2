"""Predefined queries over a data directory.

Each takes a SparkSession and ``sf_dir``, the directory containing the Parquet tables declared in
``heliofit.schema.TABLE_SCHEMAS``, and returns a DataFrame. Queries that also save results take an
optional ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``*_sql`` module with equivalent DuckDB queries, used by the tests.
"""
