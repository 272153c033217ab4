"""Text corpus preparation for language model training. No other package imports this one."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors can run its code without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
