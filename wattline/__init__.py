"""wattline: Spark jobs and reports for wholesale electricity-market data.

Raw spot-price, offer-price and generation feeds, yearly price workbooks, a
plant master and a plant registry are turned into clean tables (hourly spot
prices, daily offers and generation per plant, plants with their operators)
and queried for daily and monthly statistics, matrices, rankings, deviation
from schedule and data-quality reports.

Python functions that run inside Spark tasks (the name-key UDF, the workbook
codec) are shipped by value, so executors need no installed copy of this
package.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
