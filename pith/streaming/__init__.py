"""Structured Streaming jobs that update stored tables as edges arrive."""
