"""Executor-side helpers that operate on one block of a sparse matrix.

They are pickled by value with each job, so executors need NumPy and PyArrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
