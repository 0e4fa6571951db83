"""Structured Streaming jobs: running counts, alerts and continuous ingest."""
