"""Plans: the operators composed into whole jobs over the chart tables."""
