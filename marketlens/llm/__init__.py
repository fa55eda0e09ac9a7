"""Prepare language model training data from raw documents and web pages.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need dependencies such as NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
