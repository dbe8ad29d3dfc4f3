"""Retail batch jobs.

Each job takes a Spark session and ``source``, the directory of the warehouse tables, and returns
a DataFrame. Where possible, the matching ``*_sql`` module provides a reference query in plain
DuckDB SQL, and the tests compare the two results.
"""
