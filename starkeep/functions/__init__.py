"""Column expressions for dates, money and text, using only Spark's built-in functions."""
