"""Column expressions for text, parsing, money and dates, using Spark built-in functions."""
