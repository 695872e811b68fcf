"""Readers and writers for Parquet tables, raw CSV files, lookup files and saved reports."""
