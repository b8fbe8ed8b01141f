"""Film search by genre, actor and director."""
