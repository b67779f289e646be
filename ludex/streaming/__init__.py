"""Structured Streaming jobs: upserts, running counts, windows, landing, refresh."""
