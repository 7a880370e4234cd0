"""Column expressions: calendar arithmetic and vector maths."""
