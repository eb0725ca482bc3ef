"""Structured Streaming versions of the ingest, recommendation and log jobs."""
