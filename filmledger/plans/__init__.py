"""The batch job and its five stages, which can run individually or end to end."""
