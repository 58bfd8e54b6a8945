"""End-to-end jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Each ``*_sql`` module holds DuckDB reference queries for the corresponding jobs. The tests compare job output
against these queries.
"""
