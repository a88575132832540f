"""Readers and writers: Parquet tables, CSV files, ZIP archives, SQL databases and the payment topic."""
