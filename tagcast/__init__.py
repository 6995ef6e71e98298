"""tagcast: sensor time-series analytics for many treatment plants on Spark.

The library reads historian points and landed sensor records, cleans and
reshapes them, builds forecasting features, trains and scores forecasters,
decides model-predictive control moves, and reports on model and
controller health. Every operator is a function from DataFrame to DataFrame
keyed by ``instance_id`` (one plant or controller), so one job serves all
plants at once.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few pandas steps run in Python workers. Ship this package's functions
# by value so workers need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
