"""Column expressions: finite numbers, class probabilities, confusion metrics and JSON fields."""
