"""Queries that describe KPIs over time."""
