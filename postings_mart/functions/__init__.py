"""Column expressions: each takes columns and returns a column, and none reads or shuffles data."""
