"""DataFrame -> DataFrame operators, grouped by the family of work they serve."""
