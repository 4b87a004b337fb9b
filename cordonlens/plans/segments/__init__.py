"""Queries on zone segments and clusters."""
