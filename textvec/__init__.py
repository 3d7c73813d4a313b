"""textvec: turn tables of marketing text into searchable vector collections on Spark.

The package is a set of plain ``Column -> Column`` and ``DataFrame -> DataFrame``
functions plus a few end-to-end jobs:

* ``textvec.functions``  native column expressions (list parsing, templates,
  truncation, fingerprints, vector distances).
* ``textvec.operators``  DataFrame operators (filters, quarantine, dedupe,
  batched model inference, k-nearest-neighbour search, inverted-file index,
  vector collections).
* ``textvec.sources``    table schemas, readers and writers (catalog tables,
  part files, per-file outputs).
* ``textvec.plans``      the jobs and reports, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``textvec.streaming``  the same jobs as Structured Streaming queries that
  resume from a checkpoint.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code to the Python workers with each task, so that
# executors need no installed copy of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
