"""Readers, writers and loaders: Parquet and CSV files, catalog tables, legacy feeds."""
