"""Operators that turn raw text into training data for language models.

Each module holds one operator; ``jobs`` applies them to the tables of a data folder.
Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so the package needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
