"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Operators accept DataFrames with arbitrary columns. Those that return one row per input row preserve
all input columns, overwriting any that share a name with an output, as ``withColumn`` does.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
