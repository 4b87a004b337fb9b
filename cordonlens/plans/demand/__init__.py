"""Queries for temporal demand patterns."""
