"""Helpers that run inside Spark tasks to open, parse and extract files.

They are pickled by value with each job, so executors need PyArrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
