"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Task code is pickled by value and shipped with
each job, so executors need the third-party dependencies installed but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
