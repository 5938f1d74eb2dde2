"""Array kernels that each task runs on its partition of a matrix product.

Spark handles partitioning, shuffling and merging; see `cotally.plans`. These modules are pickled
and sent to the executors with each task, so they import nothing from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
