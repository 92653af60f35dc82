"""Operators that prepare text corpora for language-model training. Nothing else in the library depends on them.

Executor-side code is pickled by value with each task, so executors need NumPy, PyArrow and xxhash but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
