"""Queries for the no-toll counterfactual forecast."""
