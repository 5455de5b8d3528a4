"""Continuous jobs: topic landing and Silver upserts (Structured Streaming), polled capture."""
