"""NumPy kernels that run inside tasks, each on one bounded-size block partitioned by Spark.

Kernels are pickled by value, so the package does not need to be installed on executors. For the
same reason, they must not import from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
