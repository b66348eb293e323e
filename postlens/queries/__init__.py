"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use a new folder under ``spark.checkpoint.dir``. Queries that can be
expressed in plain SQL have a matching ``..._SQL`` constant in DuckDB's dialect, and the tests
compare the results of the two.
"""
