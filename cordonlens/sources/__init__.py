"""Readers for raw trips and zone tables, and writers for the summary, CSV reports and GeoJSON map."""
