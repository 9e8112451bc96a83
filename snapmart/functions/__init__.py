"""Column expressions: keys, calendar parts and typed JSON reads."""
