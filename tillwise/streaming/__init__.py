"""Structured Streaming jobs: keyed upserts maintained from arriving rows."""
