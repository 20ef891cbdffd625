"""Operators that prepare text corpora for language model training. See ``README.md`` in this directory for details.

Task code is pickled by value and shipped with each job, so executors need NumPy and PyArrow, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
