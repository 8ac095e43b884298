"""Operators that prepare a text corpus for training a language model."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed. Broadcast variables
# don't serialize code, so they hold plain tuples.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
