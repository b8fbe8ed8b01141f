"""Aggregations by franchise, person, partnership, company and genre."""
