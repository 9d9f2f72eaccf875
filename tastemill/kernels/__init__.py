"""NumPy kernels that a Spark task runs on a single size-checked group of rows.

Spark partitions the work into these groups. The kernels are pickled by value, so executors need
NumPy and PyArrow but not this package; nothing here may import from the rest of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
