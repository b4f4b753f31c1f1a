"""Revenue analytics, forecasting and vehicle allocation for rental fleets, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few Python functions that run on executors by value, so executors need
# numpy, pandas and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
