"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write files take an
``output_dir``, which defaults to a new folder in the shared workspace. Each ``*_sql`` module contains DuckDB
reference queries that the tests compare with the results of the corresponding job module.
"""
