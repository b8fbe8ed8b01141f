"""Chart datasets that can be used with any plotting library."""
