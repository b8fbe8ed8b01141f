"""Reading the input tables, calling the film service and storing results."""
