"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow, regex and xxhash installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
