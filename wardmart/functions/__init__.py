"""Column-level rules, written with Spark's built-in expressions only."""
