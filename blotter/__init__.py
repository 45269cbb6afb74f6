"""Blotter: loading, auditing and spatial analysis of police incident records on Spark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value, so this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
