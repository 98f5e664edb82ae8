"""Structured Streaming jobs: staged ingest, continuous loads, running counts."""
