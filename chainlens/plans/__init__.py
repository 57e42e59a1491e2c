"""Jobs: operators chained over source tables, with written stages."""
