"""NumPy and Arrow steps that run inside tasks, on a few megabytes of text at a time.

They travel with the task, so executors don't need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
