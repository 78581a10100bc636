"""Text corpus preparation for LLM training. The rest of the library does not depend on it."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
