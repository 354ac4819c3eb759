"""Short ad hoc queries over the dataset in `data_dir`.

Queries are grouped by their main relational operation, so they also serve as usage examples of
the library's operators and functions for anyone writing a new analysis.
"""
