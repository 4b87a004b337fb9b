"""Queries on the margin at risk from longer wait times."""
