"""Queries that estimate the toll's causal effects."""
