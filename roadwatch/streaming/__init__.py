"""Structured Streaming versions of the reports and of the ingest job."""
