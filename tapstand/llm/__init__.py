"""Prepare text corpora for training language models. Nothing else in the library depends on this.

Each module implements one operator, and ``jobs`` applies them to a directory of corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
