"""tilewatch: match landed tile footprints to subscribers' areas of interest on Spark.

Modules:

* ``functions``  column functions: WKB geometry, boxes, queue envelopes, notices
* ``sources``    table readers and writers (Parquet, GeoParquet)
* ``operators``  DataFrame-to-DataFrame building blocks (spatial join, audits)
* ``plans``      whole jobs over a folder of tables, ``fn(spark, root)``
* ``streaming``  Structured Streaming versions of the matcher and its audits
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside UDFs is shipped by value, so executors do not
# need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__version__ = "0.1.0"
