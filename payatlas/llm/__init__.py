"""Text corpus preparation for LLM training: filtering, deduplication, packing and auditing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
