"""Batch jobs.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that also
write tables take an ``output`` directory, which defaults to a new one in the shared directory. Each
``*_sql`` module reimplements the matching job module in DuckDB SQL as a reference for the tests.
"""
