"""Data quality checks on the raw landing data."""
