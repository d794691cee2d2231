"""Neighborhood analytics for gridded data on PySpark."""

import sys

from pyspark import cloudpickle

from gridloom.rules import DENOISE, LIFE, Rule

__all__ = ["DENOISE", "LIFE", "Rule"]

# Pickle kernels by value so executors need only NumPy and PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
