"""Operators that prepare text and vectors for training language models.

Functions that run inside Spark's Python workers are sent with the job, so
executors need Spark and numpy but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
