"""Operators that prepare text for training language models.

Each operator takes and returns DataFrames. Documents have ``doc_id`` and ``text`` columns.
Operators that add columns overwrite existing columns of the same name and pass the rest through
unchanged. Operators that return a new table read only their documented input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
