"""Preparation of text and web pages for training language models, as Spark jobs.

Functions of this package travel to the executors with each job, so it need not be installed
there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
