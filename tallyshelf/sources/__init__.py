"""Readers for landed tables, files, API responses, email and databases."""
