"""Named queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that match nodes or run walks accept ``settings``. Those that also write files accept an ``output`` directory,
which defaults to scratch space. The ``*_sql`` modules hold plain DuckDB reference SQL that the tests use to compute
expected results under the default settings.
"""
