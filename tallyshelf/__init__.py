"""Marketplace stock, catalogue, advertising and attribution jobs on Apache Spark."""

__version__ = "0.1.0"
