"""Structured Streaming jobs: ingest, snapshot statistics, run counts, alerts and offer scoring."""
