"""Contact graph analysis: ties, communities, distances and influence."""
