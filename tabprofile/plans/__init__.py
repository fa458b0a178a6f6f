"""Composite jobs: full profiles, stored-file profiling, catalog and ingest."""
