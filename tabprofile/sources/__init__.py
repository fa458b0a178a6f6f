"""Readers for the tables and stored CSV files the profiler works on."""

from tabprofile.sources.tables import read_table

__all__ = ["read_table"]
