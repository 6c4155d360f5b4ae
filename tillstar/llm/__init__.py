"""LLM training data preparation: deduplication, filtering, mixing, formatting and tokenisation."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
