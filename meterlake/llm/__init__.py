"""Text corpus preparation for language model training: filtering, deduplication, mixing and packaging.

Nothing else in the library depends on this package. Each operator module ends with a job that applies the operator
to the tables in an input directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
