"""Predefined queries. Each takes a session and a data directory (see ``sources.catalog``) and returns a DataFrame.

Queries that write files use a new directory under ``spark.checkpoint.dir``. Each module has a companion
``_sql`` module of DuckDB reference queries, which the tests use to verify the results.
"""
