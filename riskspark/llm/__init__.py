"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this subpackage. See its README for the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
