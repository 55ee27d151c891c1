"""Profiling, auditing and cleaning the raw crash tables."""
