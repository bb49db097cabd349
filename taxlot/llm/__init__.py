"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function over DataFrames; ``queries``
applies them to the tables of an input folder with production parameters.
Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their tasks, so the package need
# not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
