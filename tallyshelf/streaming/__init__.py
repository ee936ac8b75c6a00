"""Streaming jobs that update tables incrementally. Each run processes new files and then stops."""
