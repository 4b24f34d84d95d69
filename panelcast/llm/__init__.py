"""Operators that prepare text and embedding tables for training language models.

Every operator takes DataFrames, keeps all rows and states in its docstring
what nulls, empty texts and repeated rows give. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# The code of tasks travels with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
