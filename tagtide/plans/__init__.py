"""Batch jobs.

Each job takes a SparkSession and the directory of input tables, and returns a DataFrame. Jobs that
write tables also accept an output directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries, which the tests
use as reference implementations.
"""
