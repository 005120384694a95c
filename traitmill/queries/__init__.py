"""Predefined queries over a data directory. Each is a function taking `(spark, data_dir)`.

Queries that write tables use their `output` path, which defaults to a new directory under
`spark.checkpoint.dir`. Where a query can be expressed in SQL, the sibling `*_sql` module contains
the equivalent DuckDB statement.
"""
