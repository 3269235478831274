"""Domain-agnostic DataFrame transformations on keyed rows."""
