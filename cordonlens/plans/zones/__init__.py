"""Queries on the zones and the toll area."""
