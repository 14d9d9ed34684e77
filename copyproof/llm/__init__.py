"""Preparation of text corpora for training language models.

Functions of this package that run inside tasks are sent along with the job, so
executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
