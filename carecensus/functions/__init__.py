"""Column expressions for registry values."""
