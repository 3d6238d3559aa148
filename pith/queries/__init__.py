"""Predefined reports and jobs over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame; the input tables are listed in
``pith.sources.tables``. Queries that run a write job give it a new scratch directory and return its
output. The ``*_sql`` modules provide DuckDB SQL reference implementations of the exact queries,
written directly from their definitions, as an independent check.
"""
