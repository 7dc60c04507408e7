"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each takes a DataFrame with `doc_id` and `text` columns. Other columns
are never read, so their names cannot collide with output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
