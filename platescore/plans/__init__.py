"""Named queries over a directory of review tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries expressible in SQL have a DuckDB
reference statement, ``<QUERY_NAME>_SQL``, in the same module. Tests assert that both return the same result.
"""
