"""Column expressions: parsers, distances, calendar arithmetic and risk labels."""
