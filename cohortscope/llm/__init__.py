"""Operators that turn a raw text corpus into training data for language models.

Operators select only the specified input columns, so other input columns never collide with their
intermediate or output column names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
