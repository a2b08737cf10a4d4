"""Column expressions: UUID re-keying, type conversion, names and status labels."""
