"""quarry: analytics jobs for catalogues, Q&A graphs, reviews, quake charts and model training on Spark.

Sub-packages:

- ``sources``: readers and writers (typed CSV/TSV, edge lists, landed JSON pages, graph XML, tables).
- ``functions``: column expressions (tokens, hex colours, buckets, fixed-point text, dates).
- ``operators``: DataFrame-to-DataFrame building blocks (relational, cleaning, search, graph).
- ``ml``: median trees, bagging, MLlib model wrappers, metrics.
- ``streaming``: restartable incremental jobs and versioned upsert tables.
- ``plans``: the named jobs over the landed tables, one function per job taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (grouped pandas functions, pandas UDFs) travel with their code, so
# executors do not need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
