"""Text corpus preprocessing for language model training.

Each module implements one DataFrame operator, and :mod:`starloom.llm.queries` applies them to
the tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
