"""Operators that prepare text for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to tables of documents and web pages.  Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so it needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
