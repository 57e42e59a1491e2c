"""Domain operators: DataFrame -> DataFrame business calculations."""
