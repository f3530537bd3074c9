"""Predefined queries and jobs over the exam tables.

Each takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
results also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules hold equivalent DuckDB queries, which the tests use as a reference.
"""
