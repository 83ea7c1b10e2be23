"""Restartable Structured Streaming pipelines for ingestion, scoring and monitoring."""
