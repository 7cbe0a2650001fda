"""Structured Streaming jobs: incremental counts, feed ingestion and status upserts."""
