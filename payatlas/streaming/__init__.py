"""Structured Streaming jobs that keep tables current as submissions and revisions arrive."""
