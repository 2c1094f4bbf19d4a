"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write data
use a new scratch directory. Where the result can be expressed in SQL, a ``*_SQL`` constant next to
the query holds the DuckDB equivalent, and the tests compare the two.
"""
