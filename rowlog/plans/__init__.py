"""Prebuilt jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also accept ``output_dir``, a new or empty directory on shared storage.
If omitted, the job writes to a temporary directory that is removed when the application exits.

Each job module has a companion ``_sql`` module with the DuckDB reference queries used by the tests.
"""
