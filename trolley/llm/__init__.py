"""Operators for preparing training data: cleaning, deduplicating, mixing, sharding, encoding and searching."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, so only the driver needs the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
