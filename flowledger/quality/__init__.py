"""Data quality checks for the sources, lookups and stored history."""
