"""Column expressions: lenient parsing, bands, arg-max, rounding and hashing."""
