"""Ingestion of the API response log into raw film records, and audits of that log."""
