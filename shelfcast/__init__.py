"""shelfcast: hierarchical retail demand forecasting on Spark.

The library turns wide daily unit sales, a day calendar and weekly shelf prices
into monthly department-store series, repairs outliers, rolls the series up a
crossed product x geography hierarchy, fits forecasting models to every node,
reconciles the forecasts so that levels add up, picks the best candidate per
leaf on a holdout and publishes year-end forecasts with prediction intervals.
It also resolves a late, repeated and restated daily feed of till records, in
batch and as a Structured Streaming job.

Every function takes and returns Spark DataFrames; paths and parameters are
arguments.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Python workers (grouped pandas steps) are shipped
# with the task by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
