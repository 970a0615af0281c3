"""Readers and writers for CSV exports, Parquet tables and intermediate results."""
