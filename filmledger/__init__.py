"""Ingest, clean and analyse a film catalogue with Spark."""

__version__ = "0.1.0"
