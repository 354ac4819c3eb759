"""Relational operators that preserve parallelism on skewed data."""
