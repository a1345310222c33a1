"""Column expressions for parsing invoice fields and computing derived values."""
