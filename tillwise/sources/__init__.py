"""Table I/O: declared schemas, datasets, stored tables, CSV and raw feeds."""
