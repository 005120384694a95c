"""Readers and writers for CSV files, raw line tables, Parquet tables and keyed upsert tables."""
