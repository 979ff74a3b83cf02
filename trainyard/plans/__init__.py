"""Batch jobs and queries, organized into one package per domain.

A *job* takes input paths and an output directory, writes its results and reports there, and returns
its main result. A *query* takes ``(spark, data_dir)``, where ``data_dir`` holds Parquet tables, and
returns a DataFrame. Queries that run a job write to a new directory under ``spark.checkpoint.dir``.
A ``.sql`` file next to a query is an independent DuckDB reference implementation used in tests.
"""
