"""Graph analysis of people and films: groups, distances, deduplication and name disambiguation."""
