"""Continuous versions of the catalog and profiling jobs (Structured Streaming)."""
