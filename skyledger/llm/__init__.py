"""Operators that prepare a text corpus for training a language model.

Each operator adds its output columns to the input DataFrame, replacing existing columns of the same name.
All other columns pass through unchanged, regardless of name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
