"""Generic DataFrame transformations that are not tied to a specific table."""
