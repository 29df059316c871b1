"""Select, validate, compare and merge sheet exports from multiple businesses."""
