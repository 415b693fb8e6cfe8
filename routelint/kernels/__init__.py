"""NumPy kernels that run inside Spark tasks on bounded batches of already shuffled data.

The kernels depend on nothing else in the library and are pickled by value, so executors need NumPy
and PyArrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
