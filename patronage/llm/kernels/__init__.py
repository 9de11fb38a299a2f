"""Kernels that run inside tasks, each on one bounded block of data partitioned by Spark.

Kernels are pickled by value, so the package does not need to be installed on executors. For the
same reason, they import nothing from the package except other kernels.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
