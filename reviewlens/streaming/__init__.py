"""Structured Streaming jobs that score reviews and requests as they arrive."""
