"""Structured Streaming versions of the scoring, resolution and metrics jobs."""
