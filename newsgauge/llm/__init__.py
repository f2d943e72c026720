"""Operators that prepare text corpora and embeddings for training language models.

Functions of this package that run inside tasks are sent with the job, so
executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
