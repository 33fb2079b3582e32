"""Column expressions and SQL routines that use only Spark's built-in functions."""
