"""Operators that prepare text for training language models. Nothing else in the library uses them.

Most of them add columns to the input DataFrame. These preserve all rows, including duplicates, and
all columns, except that an added column replaces an existing one of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and Arrow installed but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
