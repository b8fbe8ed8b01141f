"""Transform raw film records into the flat catalogue, credits table and change history."""
