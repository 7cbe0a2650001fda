"""Operators that prepare text corpora for training language models.

Their Python functions travel to the executors by value, so the package only
needs to be installed where the application starts.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
