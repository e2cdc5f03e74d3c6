"""Readers and writers: CSV exports, drop folders, Parquet tables and intermediate results."""
