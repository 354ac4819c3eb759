"""Read-only analyses.

In each package, the topic modules define DataFrame transformations, and `queries` runs them on
the tables in a dataset directory.
"""
