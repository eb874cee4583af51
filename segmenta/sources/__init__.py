"""Readers and writers: parquet tables, delivered CSV files, CSV exports."""
