"""Sinks for warehouse tables and published reports. This package never deletes files."""
