"""Column expressions: JSON fields, time conversions and the function library."""
