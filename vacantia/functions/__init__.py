"""Column expressions for row-level rules, using only built-in Spark functions."""
