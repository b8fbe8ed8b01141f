"""Data profiling and quality checks for raw records and the catalogue."""
