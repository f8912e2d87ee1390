"""Column expressions and code values shared across the library."""
