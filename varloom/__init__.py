"""Import, store and analyze tumor variants and gene models with Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python functions that run inside tasks are shipped with the job
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
