"""Preparing text corpora for language-model training: one module per operator.

Functions that run on executors are sent with the job, so the cluster needs no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
