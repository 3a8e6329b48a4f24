"""Column expressions: parsing, field splitting, calendar labels and measures."""
