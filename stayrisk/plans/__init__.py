"""Batch jobs. Each takes a Spark session and an input directory and returns its result as a DataFrame.

Jobs that write output also accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
