"""Data quality audits of the raw records and the cleaning pipeline."""
