"""Operators for preparing LLM training data: language ID, filtering, deduplication, scoring, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle the operators' NumPy code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
