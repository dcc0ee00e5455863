"""Structured Streaming versions of the ingest, aggregate and upsert jobs."""
