"""Spark-native table profiling and data-quality scoring.

The package computes, for DataFrames and stored CSV files of any size, the
numbers a data-quality service reports: column types, missing and distinct
values, exact numeric statistics with interquartile outliers, duplicate rows,
a short preview and a quality score with graded issues.  It also admits and
validates incoming CSV uploads in bulk and keeps a dataset catalog.

Every operator is a DataFrame transformation built from Spark's built-in
functions, so Catalyst plans it and executors run it in whole-stage code.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run inside tasks are sent along with the job, so the library
# needs installing on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
