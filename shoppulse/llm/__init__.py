"""Operators that prepare a text corpus for training language models.

Each takes DataFrames and returns a DataFrame or a fitted model. Predefined queries over a directory
of tables are in :mod:`shoppulse.llm.queries`. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
