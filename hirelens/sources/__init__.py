"""Readers and writers for Parquet tables, CSV files, delivered files and search result pages."""
