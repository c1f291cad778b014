"""Spark jobs that turn stored retail-sales reports into facts, totals, charts and analyses."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run on executors are serialized with their
# tasks. Executors need NumPy, pandas and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
