"""Column expressions for manually entered text, wall-clock timestamps and exact rounding.

All use Spark built-in functions, and none raises on malformed input.
"""
