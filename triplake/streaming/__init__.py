"""Structured Streaming versions of the ingest, cleaning and mart jobs."""
