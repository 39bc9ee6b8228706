"""Readers and writers: stored Parquet tables, CSV files and saved results."""
