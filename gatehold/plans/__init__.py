"""End-to-end batch jobs.

Each report takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet tables, and returns a
DataFrame. A companion ``<module>_sql`` module provides equivalent DuckDB SQL, which the tests use
as a reference implementation.
"""
