"""Predefined queries, each taking a SparkSession and the directory of the input tables.

The `*_SQL` constant next to a query is the equivalent DuckDB SQL, over views named after the
tables. The tests compare the two results.
"""
