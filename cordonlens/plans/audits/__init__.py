"""Data quality audit queries."""
