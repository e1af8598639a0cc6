"""Text corpus preparation for language model training: filter, deduplicate, mix, shard, encode.

Operators take DataFrames with the columns listed in their docstrings and ignore all others.
Nothing else in faremill depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that faremill need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
