"""Shared column expressions that give each catalogue term a single definition."""
