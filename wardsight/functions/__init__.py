"""Column expressions for text, names, dates and deterministic pseudo-random values."""
