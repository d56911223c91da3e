"""Ready-to-run plans: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

A plan passes the tables to an operator or a job and returns the result. Plans never write to
``data_dir``: jobs that persist output write to a new directory in the shared scratch space.
Each ``*_sql`` module holds the DuckDB reference queries used to test the matching plan module.
"""
