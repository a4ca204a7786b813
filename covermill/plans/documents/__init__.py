"""Document compliance of bound policies."""
