"""Operators that prepare training data for language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
