"""Ingestion, modelling and content-based recommendation for large fiction archives, built on Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that worker-side functions are serialized with their tasks.
# Executors then need NumPy and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
