"""Structured Streaming versions of the bar jobs."""
