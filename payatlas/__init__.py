"""Salary analytics on PySpark: ingestion, cleaning, reports, audits, models and streaming."""
