"""LLM training data preparation: filter, deduplicate, score, mix and shard text.

The operators take and return DataFrames. `queries` applies each one to a directory of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and executors need only numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
