"""Predefined queries over a directory of Parquet datasets, each a function of ``(spark, sf_dir)``.

The datasets are read-only: queries that write use a new warehouse in the shared directory.
Each module has a companion ``*_sql.py`` with equivalent DuckDB SQL, used as a reference in tests.
"""
