"""Structured Streaming jobs: ingest, control, predictions and monitoring."""
