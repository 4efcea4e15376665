"""Column expressions: validation, text conforming and report formats."""
