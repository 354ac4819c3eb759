"""Prepare a text corpus for language-model training: extract, filter, deduplicate, mix, encode.

Nothing else in the library depends on this package. Its operators are DataFrame transformations;
`queries` applies each one to the tables in a dataset directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
