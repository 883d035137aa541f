"""Column expressions: arithmetic, text cleaning, labels, JSON types, geography."""
