"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface; ``jobs`` binds
them to the tables ``documents``, ``pages`` and ``benchmark``.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Tasks carry this package's functions with them, so executors need no installed copy.
register_pickle_by_value(sys.modules[__name__])
