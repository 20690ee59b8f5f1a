"""The named queries.  Each is a function of ``(spark, tables_dir)`` that reads
the Parquet tables in ``tables_dir`` and returns a DataFrame.

Several modules also hold DuckDB SQL (constants ending in ``_SQL``) that
states what a query returns over the same tables; the tests compare the two.
"""
