"""Structured Streaming jobs: incremental bronze ingest and a live silver table."""
