"""Operators that prepare a text corpus for training a language model.

They read documents from the columns `doc_id` (an integer) and `text`, and vectors from `vec_id`
and `embedding`. Other columns never affect a result, regardless of their names. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
