"""Predefined queries over a directory of tables. Each takes a Spark session and that directory.

Where a query can be expressed in SQL, a constant next to it holds the DuckDB reference query, over
views named after the tables. The tests validate each query against its reference SQL.
"""
