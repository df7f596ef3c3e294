"""Ingestion of delivered CSV files and subsequent record revisions."""
