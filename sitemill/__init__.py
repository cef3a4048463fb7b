"""Spark jobs for the logs, crawl data, articles and sales of a network of websites."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
