"""Predefined jobs that run on a directory of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write reports or models accept an
``output_dir``, which defaults to a new directory on the cluster's shared storage. The ``*_sql`` modules contain
equivalent DuckDB queries that the tests use as reference implementations.
"""
