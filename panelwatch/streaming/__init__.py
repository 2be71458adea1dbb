"""Structured Streaming versions of the ingest, totals and detection jobs."""
