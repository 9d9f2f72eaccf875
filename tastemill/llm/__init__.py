"""Prepare training data for language models: extract, filter, deduplicate, mix and tokenize.

Nothing else in the library imports this package. Its code is pickled by value and shipped with each
task, so executors need NumPy and PyArrow but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
