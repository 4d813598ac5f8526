"""Predefined queries over a directory of Parquet tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that write output
also accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB reference queries for the matching module, where SQL can express them.
They are written for readability and testing rather than performance.
"""
