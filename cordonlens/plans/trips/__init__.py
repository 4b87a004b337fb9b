"""Queries on trip-level records and the stored summary."""
