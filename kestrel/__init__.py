"""kestrel: composable PySpark DataFrame operators for tables, text and series.

Every public function takes and returns Spark DataFrames (or a SparkSession and
paths) so the work runs as Spark jobs: scans, joins, aggregates, windows and,
where no built-in expression fits, Arrow-batched Python over partitions.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python stages (mapInArrow, applyInPandas) ship their functions by value, so
# executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["session"]
