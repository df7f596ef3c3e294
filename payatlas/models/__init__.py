"""Models fitted to the salary records."""
