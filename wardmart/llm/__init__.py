"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Unless documented otherwise, operators take a
DataFrame with ``doc_id`` and ``text``, and ignore or pass through other columns regardless of name.
Those with a ``scratch`` argument write intermediate tables there and read their result from them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party packages but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
