"""Weekly fantasy-football forecasting on Spark: feeds, features, models and reports."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so they are serialized with each task. Executors need
# numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
