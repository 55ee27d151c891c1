"""Structured Streaming jobs that update stored results as deliveries arrive."""
