"""Readers and writers for Parquet tables, CSV files and versioned tables."""
