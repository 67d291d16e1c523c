"""Column expressions: JSON text handling, clocks and lookups."""
