"""Column expressions for seeded random values, scoring, rotation periods and text escaping."""
