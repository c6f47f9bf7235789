"""Structured Streaming jobs: live win rates, raw-line ingest, hourly counts."""
