"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. Operators that add columns preserve the input
columns, overwriting any that have the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
