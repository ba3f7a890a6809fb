"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface (``DataFrame`` in, ``DataFrame`` out)
and, at its end, the named job that applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this code with the job, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
