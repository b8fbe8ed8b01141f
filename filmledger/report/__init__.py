"""Metrics and statistical tests for the catalogue report."""
