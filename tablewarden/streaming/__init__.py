"""Structured Streaming ingestion from an inbox folder, with exactly-once commits."""
