"""Generic DataFrame operators: survivors, ranking, positions, key checks, statistics."""
