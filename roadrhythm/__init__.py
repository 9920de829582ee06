"""Time-of-day signal plans and travel-time reports from road-traffic sensors, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy and XLSX helpers by value so they ship with the tasks that use them and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
