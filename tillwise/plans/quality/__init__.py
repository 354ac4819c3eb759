"""Data quality checks: key uniqueness, referential integrity and missing-value profiling."""
