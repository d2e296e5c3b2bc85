"""Structured Streaming jobs. Each run processes the data new since the last run, then stops."""
