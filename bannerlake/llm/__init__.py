"""Operators that turn a raw text corpus into training data: search, filters, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
