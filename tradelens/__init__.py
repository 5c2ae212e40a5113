"""tradelens: trading-system performance analytics as Spark DataFrame jobs.

Every operator takes equity curves and trade lists for many systems at once
(keyed by ``system_id``) and returns an ordinary lazy Spark DataFrame.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks (grouped pandas steps) are shipped by value,
# so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
